WITH winners AS {{winning_corrections}}, loaded AS (
    SELECT * FROM {{stored_clicks}}
    UNION ALL BY NAME
    SELECT * FROM {{bronze_replay_to_silver}}
    UNION ALL BY NAME
    SELECT * FROM {{silver_job}}
), clicks AS (
    SELECT * FROM (
        SELECT * FROM loaded WHERE eventId NOT IN (SELECT eventId FROM winners)
        UNION ALL BY NAME
        SELECT * FROM winners WHERE change_type = 'upsert'
    )
    ANTI JOIN erasure_requests USING (userId)
)
SELECT * FROM {{window_totals}}
JOIN (
    SELECT
        campaignId,
        time_bucket(INTERVAL 5 MINUTE, clickTS) AS windowStart,
        count(*) FILTER (clickDate < '2026-03-02') AS expiredClicks
    FROM clicks
    GROUP BY ALL
) USING (campaignId, windowStart)
