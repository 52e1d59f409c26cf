-- Distinct instants, their UTC wall time and back to epoch ms.
SELECT DISTINCT ts, epoch_ms(ts) AS utc_time, epoch_us(epoch_ms(ts)) // 1000 AS back_ms
FROM listen_events WHERE ts IS NOT NULL
