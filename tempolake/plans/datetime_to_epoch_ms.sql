-- UTC wall times back to epoch milliseconds.
SELECT DISTINCT epoch_ms(ts) AS utc_time, ts FROM listen_events WHERE ts IS NOT NULL
