-- Sessions cut at thirty minutes of inactivity.
WITH events AS (
    SELECT DISTINCT ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
           itemInSession, location, userAgent, auth, method, status, registration
    FROM listen_events
),
ev AS (
    SELECT userId, ts, sessionId FROM events WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL
),
inst AS (
    SELECT userId, ts, max(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN ts END)
               OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_start
    FROM (SELECT userId, ts, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts
          FROM (SELECT DISTINCT userId, ts FROM ev))
)
SELECT e.userId AS user_id, i.session_start, MAX(e.ts) AS session_end, COUNT(*) AS n_events,
       COUNT(DISTINCT e.sessionId) AS n_client_sessions
FROM ev e JOIN inst i ON e.userId = i.userId AND e.ts = i.ts
GROUP BY e.userId, i.session_start
