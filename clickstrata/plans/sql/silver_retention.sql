SELECT * FROM {{gold_job}}
JOIN (
    SELECT
        campaignId,
        time_bucket(INTERVAL 5 MINUTE, clickTS) AS windowStart,
        count(*) FILTER (clickDate < '2026-03-02') AS expiredClicks
    FROM {{stored_clicks}}
    GROUP BY ALL
) USING (campaignId, windowStart)
