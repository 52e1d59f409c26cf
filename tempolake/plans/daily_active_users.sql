-- Known users and distinct events per UTC day.
WITH events AS (
    SELECT DISTINCT ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
           itemInSession, location, userAgent, auth, method, status, registration
    FROM listen_events
)
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users, COUNT(*) AS events
FROM events WHERE ts IS NOT NULL
GROUP BY 1
