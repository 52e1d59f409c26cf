-- Every event matched by exact name and title, duplicates kept.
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
SELECT e.ts, e.userId, e.level, s.song_id, a.artist_id, e.sessionId, e.location, e.userAgent
FROM listen_events e
JOIN (SELECT DISTINCT artist_id, artist_name FROM dim_artist) a ON e.artist = a.artist_name
JOIN (SELECT DISTINCT song_id, title FROM dim_song) s ON e.song = s.title
