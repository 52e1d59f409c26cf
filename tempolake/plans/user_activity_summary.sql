-- Per-user activity profile.
WITH events AS (
    SELECT DISTINCT ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
           itemInSession, location, userAgent, auth, method, status, registration
    FROM listen_events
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
)
SELECT a.*, u.level AS level_now FROM (
    SELECT userId AS user_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'play') AS plays,
           COUNT(DISTINCT sessionId) AS sessions,
           COALESCE(SUM(length) FILTER (WHERE page = 'play'), 0.0) AS listen_seconds,
           MIN(ts) AS first_ts, MAX(ts) AS last_ts
    FROM events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId) a
LEFT JOIN dim_user u ON u.user_id = a.user_id
