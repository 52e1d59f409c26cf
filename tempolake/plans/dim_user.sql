-- User dimension: each known user's latest event.
WITH dim_user AS (
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY userId
            ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, firstName DESC NULLS LAST,
                     lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
        FROM listen_events
        WHERE userId IS NOT NULL AND userId <> '')
    WHERE rn = 1
)
SELECT * FROM dim_user
