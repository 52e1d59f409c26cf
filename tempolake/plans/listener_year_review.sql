-- Each listener's plays, favourites, new artists and longest daily streak per year.
WITH plays AS (
    SELECT userId AS user_id, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(epoch_ms(ts) AS DATE) AS day, artist, song
    FROM (SELECT DISTINCT * EXCLUDE (src_path) FROM listen_events WHERE page = 'play' AND ts IS NOT NULL AND userId <> '')
),
artists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, artist) AS place,
           year = MIN(year) OVER (PARTITION BY user_id, artist) AS is_new
    FROM (SELECT user_id, year, artist, COUNT(*) AS n FROM plays WHERE artist IS NOT NULL GROUP BY ALL)
),
songs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, song) AS place
    FROM (SELECT user_id, year, song, COUNT(*) AS n FROM plays WHERE song IS NOT NULL GROUP BY ALL)
),
streaks AS (
    SELECT user_id, year, COUNT(*) AS days
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY day) AS INTEGER) AS run
          FROM (SELECT DISTINCT user_id, year, day FROM plays))
    GROUP BY user_id, year, run
)
SELECT p.user_id, p.year, COUNT(*) AS plays, any_value(a.artist) AS top_artist, COALESCE(any_value(a.n), 0) AS top_artist_plays,
       any_value(s.song) AS top_song,
       (SELECT COUNT(*) FROM artists x WHERE x.user_id = p.user_id AND x.year = p.year AND x.is_new) AS new_artists,
       CAST((SELECT MAX(days) FROM streaks x WHERE x.user_id = p.user_id AND x.year = p.year) AS INTEGER) AS longest_streak
FROM plays p
LEFT JOIN artists a ON a.user_id = p.user_id AND a.year = p.year AND a.place = 1
LEFT JOIN songs s ON s.user_id = p.user_id AND s.year = p.year AND s.place = 1
GROUP BY p.user_id, p.year
