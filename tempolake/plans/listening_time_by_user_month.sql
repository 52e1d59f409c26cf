-- Plays and listening time per user and month.
WITH events AS (
    SELECT DISTINCT ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
           itemInSession, location, userAgent, auth, method, status, registration
    FROM listen_events
)
SELECT userId AS user_id, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       COUNT(*) AS plays, COALESCE(SUM(length), 0.0) AS listen_seconds
FROM events WHERE page = 'play' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2, 3
