-- Every event with its UTC wall time and calendar parts.
SELECT ts, epoch_ms(ts) AS utc_time,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(isodow(epoch_ms(ts)) AS INTEGER) AS weekday,
       userId, sessionId
FROM listen_events
