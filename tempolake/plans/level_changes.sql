-- Every level change between successive events of a user.
WITH events AS (
    SELECT DISTINCT ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
           itemInSession, location, userAgent, auth, method, status, registration
    FROM listen_events
),
seq AS (
    SELECT userId, ts, level,
           lag(level) OVER (PARTITION BY userId ORDER BY ts ASC NULLS FIRST, sessionId ASC NULLS FIRST,
                            itemInSession ASC NULLS FIRST, level ASC NULLS FIRST) AS prev_level,
           row_number() OVER (PARTITION BY userId ORDER BY ts ASC NULLS FIRST, sessionId ASC NULLS FIRST,
                            itemInSession ASC NULLS FIRST, level ASC NULLS FIRST) AS pos
    FROM events WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL AND level IS NOT NULL
)
SELECT userId AS user_id, ts, prev_level AS from_level, level AS to_level
FROM seq WHERE prev_level IS NOT NULL AND prev_level <> level
