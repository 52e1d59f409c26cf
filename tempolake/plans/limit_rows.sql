-- Rows a limit of twenty keeps.
SELECT LEAST(COUNT(*), 20) AS n_rows FROM listen_events
