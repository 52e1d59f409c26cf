-- Play candidates per month by catalog match status.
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
)
SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CASE WHEN a_ok AND s_ok THEN 'matched' WHEN a_ok THEN 'artist_only' WHEN s_ok THEN 'song_only' ELSE 'neither' END AS status,
       COUNT(*) AS n_events
FROM (SELECT c.ts,
             EXISTS (SELECT 1 FROM dim_artist a WHERE a.artist_name = c.artist) AS a_ok,
             EXISTS (SELECT 1 FROM dim_song s WHERE s.title = c.song) AS s_ok
      FROM (SELECT DISTINCT ts, userId, level, song, artist, sessionId, location, userAgent FROM listen_events
            WHERE ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL) c)
GROUP BY 1, 2, 3
