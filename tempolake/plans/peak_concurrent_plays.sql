-- The most plays running at once per day, counted at each start.
WITH plays AS (
    SELECT ts, ts + 1000 * CAST(floor(length) AS BIGINT) AS stop FROM (SELECT DISTINCT * EXCLUDE (src_path) FROM listen_events WHERE page = 'play' AND ts IS NOT NULL AND length >= 1)
),
changes AS (
    SELECT instant, SUM(d) AS d, MAX(d) AS starts FROM (SELECT ts AS instant, 1 AS d FROM plays UNION ALL SELECT stop, -1 FROM plays) GROUP BY instant
),
running AS (
    SELECT instant, starts, CAST(SUM(d) OVER (ORDER BY instant) AS BIGINT) AS n FROM changes
)
SELECT day, n AS peak, instant AS peak_ts
FROM (SELECT CAST(epoch_ms(instant) AS DATE) AS day, n, instant, row_number() OVER (PARTITION BY CAST(epoch_ms(instant) AS DATE) ORDER BY n DESC, instant) AS place
      FROM running WHERE starts = 1)
WHERE place = 1
