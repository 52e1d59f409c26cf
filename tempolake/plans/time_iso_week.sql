-- Distinct instants with their UTC week.
SELECT DISTINCT ts, CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week FROM listen_events WHERE ts IS NOT NULL
