-- The log with snake_case user and session fields.
SELECT ts, userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, page, song, artist, length,
       sessionId AS session_id, itemInSession, location, userAgent, auth, method, status, registration, src_path
FROM listen_events
