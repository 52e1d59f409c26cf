-- Distinct instants with their UTC day.
SELECT DISTINCT ts, CAST(day(epoch_ms(ts)) AS INTEGER) AS day FROM listen_events WHERE ts IS NOT NULL
