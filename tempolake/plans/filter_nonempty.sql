-- Log rows with a non-empty user id.
SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
