-- Distinct user ids and user-session pairs, null as a value.
SELECT COUNT(DISTINCT {'u': userId}) AS n_users, COUNT(DISTINCT {'u': userId, 's': sessionId}) AS n_user_sessions
FROM listen_events
