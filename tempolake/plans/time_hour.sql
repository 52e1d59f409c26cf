-- Distinct instants with their UTC hour.
SELECT DISTINCT ts, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour FROM listen_events WHERE ts IS NOT NULL
