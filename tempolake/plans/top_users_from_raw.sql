-- Top users over every matched event, duplicates kept.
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
dim_user AS (
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY userId
            ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, firstName DESC NULLS LAST,
                     lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
        FROM listen_events
        WHERE userId IS NOT NULL AND userId <> '')
    WHERE rn = 1
),
plays AS (
    SELECT e.userId AS user_id, e.sessionId AS session_id
    FROM listen_events e
    JOIN (SELECT DISTINCT artist_id, artist_name FROM dim_artist) a ON e.artist = a.artist_name
    JOIN (SELECT DISTINCT song_id, title FROM dim_song) s ON e.song = s.title
)
SELECT u.first_name, u.last_name, p.user_id, COUNT(DISTINCT p.session_id) AS session_count
FROM plays p
JOIN dim_user u ON u.user_id = p.user_id
GROUP BY u.first_name, u.last_name, p.user_id
ORDER BY session_count DESC, p.user_id ASC
LIMIT 10
