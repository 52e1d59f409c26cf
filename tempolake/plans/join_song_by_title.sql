-- Distinct plays with the song ids of their exact title.
WITH dim_song AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
),
plays AS (SELECT DISTINCT ts, userId, level, song, artist, sessionId, location, userAgent FROM listen_events WHERE ts IS NOT NULL)
SELECT p.*, s.song_id FROM plays p JOIN (SELECT DISTINCT song_id, title FROM dim_song) s ON p.song = s.title
