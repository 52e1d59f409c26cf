-- Weekly top twenty songs with their chart history.
WITH dim_artist AS (
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY artist_id
            ORDER BY duration ASC NULLS FIRST, song_id ASC NULLS FIRST, artist_name ASC NULLS FIRST,
                     artist_location ASC NULLS FIRST, artist_latitude ASC NULLS FIRST,
                     artist_longitude ASC NULLS FIRST) AS rn
        FROM song_records)
    WHERE rn = 1
),
dim_song AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
),
fact_songplay AS (
    SELECT e.ts, CAST(year(epoch_ms(e.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(e.ts)) AS INTEGER) AS month,
           e.userId AS user_id, e.level, s.song_id, a.artist_id, e.sessionId AS session_id, e.location, e.userAgent
    FROM (SELECT DISTINCT ts, userId, level, song, artist, sessionId, location, userAgent
          FROM listen_events WHERE ts IS NOT NULL) e
    JOIN (SELECT DISTINCT artist_id, artist_name FROM dim_artist) a ON e.artist = a.artist_name
    JOIN (SELECT DISTINCT song_id, title FROM dim_song) s ON e.song = s.title
),
chart AS (
    SELECT * FROM (
        SELECT week_start, song_id, plays,
               CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS INTEGER) AS rank
        FROM (SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start, song_id, COUNT(*) AS plays
              FROM fact_songplay WHERE song_id IS NOT NULL GROUP BY ALL))
    WHERE rank <= 20
)
SELECT c.week_start, c.rank, c.song_id, c.plays,
       (SELECT p.rank FROM chart p WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_rank,
       (SELECT MIN(p.rank) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS peak_rank,
       (SELECT COUNT(*) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c
