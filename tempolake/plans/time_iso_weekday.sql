-- Distinct instants with their UTC weekday.
SELECT DISTINCT ts, CAST(isodow(epoch_ms(ts)) AS INTEGER) AS weekday FROM listen_events WHERE ts IS NOT NULL
