-- Fact rows whose song belongs to another artist, per month.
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
)
SELECT year, month, COUNT(*) AS fact_rows,
       SUM(CASE WHEN NOT EXISTS (SELECT 1 FROM dim_song s WHERE s.song_id = f.song_id AND s.artist_id = f.artist_id)
                THEN 1 ELSE 0 END)::BIGINT AS cross_rows
FROM fact_songplay f
GROUP BY year, month
