-- Per known user id, the latest event.
SELECT userId, ts, level, firstName, lastName, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST,
           firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
    FROM listen_events WHERE userId IS NOT NULL AND userId <> '')
WHERE rn = 1
