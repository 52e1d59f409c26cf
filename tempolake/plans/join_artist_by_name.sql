-- Distinct plays with the artist ids of their exact artist name.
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
plays AS (SELECT DISTINCT ts, userId, level, song, artist, sessionId, location, userAgent FROM listen_events WHERE ts IS NOT NULL)
SELECT p.*, a.artist_id FROM plays p JOIN (SELECT DISTINCT artist_id, artist_name FROM dim_artist) a ON p.artist = a.artist_name
