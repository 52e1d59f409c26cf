-- Distinct instants with their UTC month.
SELECT DISTINCT ts, CAST(month(epoch_ms(ts)) AS INTEGER) AS month FROM listen_events WHERE ts IS NOT NULL
