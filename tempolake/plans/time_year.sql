-- Distinct instants with their UTC year.
SELECT DISTINCT ts, CAST(year(epoch_ms(ts)) AS INTEGER) AS year FROM listen_events WHERE ts IS NOT NULL
