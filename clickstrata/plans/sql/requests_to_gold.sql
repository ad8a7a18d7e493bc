WITH clicks AS (
    SELECT campaignId, received_at AS clickTS, TRY_CAST(trim(cost) AS DOUBLE) AS revenue
    FROM {{posted_requests}}
    WHERE eventId IS NOT NULL AND campaignId IS NOT NULL AND revenue IS NOT NULL
)
SELECT * FROM {{window_totals}}
