-- Events that carry a user id.
SELECT ts, userId, sessionId, page, level FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
