-- One row per client session.
WITH events AS (
    SELECT DISTINCT ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
           itemInSession, location, userAgent, auth, method, status, registration
    FROM listen_events
)
SELECT userId AS user_id, sessionId AS session_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE page = 'play') AS n_plays,
       COALESCE(SUM(length) FILTER (WHERE page = 'play'), 0.0) AS listen_seconds, MAX(itemInSession) AS max_item
FROM events WHERE sessionId IS NOT NULL
GROUP BY userId, sessionId
