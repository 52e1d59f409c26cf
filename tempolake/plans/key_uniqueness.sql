-- Rows beside distinct user ids of the log.
SELECT COUNT(*) AS n_rows, COUNT(DISTINCT {'k': userId}) AS n_keys FROM listen_events
