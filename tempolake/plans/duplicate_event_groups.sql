-- Groups of rows equal in every field but the source file.
SELECT ts, userId, sessionId, itemInSession, page, COUNT(*) AS n_rows, COUNT(DISTINCT src_path) AS n_files,
       MIN(src_path) AS first_file
FROM listen_events
GROUP BY ts, userId, firstName, lastName, gender, level, page, song, artist, length, sessionId,
         itemInSession, location, userAgent, auth, method, status, registration
HAVING COUNT(*) > 1
