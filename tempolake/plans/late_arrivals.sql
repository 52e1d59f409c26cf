-- Rows filed after their own UTC event day.
SELECT * FROM (
    SELECT src_path, ts, userId, sessionId, itemInSession,
           CAST(datediff('day', CAST(epoch_ms(ts) AS DATE),
                         CAST(regexp_extract(src_path, '(\d{4}-\d{2}-\d{2})-events[^/]*$', 1) AS DATE)) AS INTEGER) AS days_late
    FROM listen_events WHERE ts IS NOT NULL)
WHERE days_late > 0
