WITH recorded AS (SELECT eventId FROM silver_history UNION SELECT eventId FROM {{silver_job}})
SELECT
    request_id,
    eventId,
    CASE
        WHEN object IS NULL THEN 'refused'
        WHEN eventId IS NULL THEN 'published'
        WHEN eventId IN (FROM recorded) THEN 'known'
        WHEN row_number() OVER (PARTITION BY eventId ORDER BY received_at, request_id) > 1
            THEN 'repeat'
        ELSE 'published'
    END AS outcome
FROM {{posted_requests}}
