-- Row count of the log.
SELECT COUNT(*) AS n_rows FROM listen_events
