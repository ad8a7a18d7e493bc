SELECT
    clicks.campaignId,
    CASE
        WHEN campaigns.campaignId IS NULL THEN 'unknown_campaign'
        WHEN clickTS::DATE < start_date THEN 'before_start'
        WHEN clickTS::DATE > end_date THEN 'after_end'
    END AS finding,
    count(*) AS clickCount,
    coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS finiteRevenue
FROM {{stored_clicks}} AS clicks
LEFT JOIN campaigns ON campaigns.campaignId = clicks.campaignId
WHERE finding IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT campaignId, 'no_clicks', 0, 0 FROM campaigns ANTI JOIN silver_history USING (campaignId)
