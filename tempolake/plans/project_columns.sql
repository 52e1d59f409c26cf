-- The eight play-key fields of the log.
SELECT ts, userId, level, song, artist, sessionId, location, userAgent FROM listen_events
