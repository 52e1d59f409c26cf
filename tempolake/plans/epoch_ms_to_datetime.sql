-- Distinct instants as UTC wall time.
SELECT DISTINCT ts, epoch_ms(ts) AS utc_time FROM listen_events WHERE ts IS NOT NULL
