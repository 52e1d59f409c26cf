-- Counts of consecutive song pairs within sessions.
WITH events AS (
    SELECT DISTINCT ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
           itemInSession, location, userAgent, auth, method, status, registration
    FROM listen_events
)
SELECT from_song, to_song, COUNT(*) AS n FROM (
    SELECT lag(song) OVER (PARTITION BY userId, sessionId
                           ORDER BY itemInSession ASC NULLS FIRST, ts ASC NULLS FIRST, song ASC NULLS FIRST) AS from_song,
           song AS to_song
    FROM events
    WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL AND page = 'play' AND song IS NOT NULL)
WHERE from_song IS NOT NULL
GROUP BY from_song, to_song
