-- Weekly retention of user cohorts, Nov 2018 to Jan 2019.
WITH act AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week
    FROM listen_events
    WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
      AND CAST(epoch_ms(ts) AS DATE) >= DATE '2018-11-01' AND CAST(epoch_ms(ts) AS DATE) < DATE '2019-02-01'
),
coh AS (SELECT userId, MIN(week) AS cohort_week FROM act GROUP BY userId),
sizes AS (
    SELECT cohort_week, COUNT(*) AS cohort_size FROM coh GROUP BY cohort_week
),
grid AS (
    SELECT cohort_week, cohort_size, CAST(k AS INTEGER) AS week_offset
    FROM sizes, generate_series(0, CAST(datediff('day', cohort_week, DATE '2019-01-31') // 7 AS BIGINT)) AS g(k)
)
SELECT g.cohort_week, g.week_offset, g.cohort_size, COUNT(a.userId) AS active_users
FROM grid g
LEFT JOIN coh c ON c.cohort_week = g.cohort_week
LEFT JOIN act a ON a.userId = c.userId AND a.week = g.cohort_week + 7 * g.week_offset
GROUP BY g.cohort_week, g.week_offset, g.cohort_size
