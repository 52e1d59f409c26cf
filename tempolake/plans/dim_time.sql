-- Time dimension: UTC calendar parts per distinct instant.
WITH dim_time AS (
    SELECT ts,
           CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
           CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
           CAST(year(t) AS INTEGER) AS year, CAST(isodow(t) AS INTEGER) AS weekday
    FROM (SELECT DISTINCT ts, epoch_ms(ts) AS t FROM listen_events WHERE ts IS NOT NULL)
)
SELECT * FROM dim_time
