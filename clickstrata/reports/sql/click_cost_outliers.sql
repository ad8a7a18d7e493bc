SELECT
    eventId, campaignId, clickTS, revenue,
    quantile_disc(revenue, 0.5) OVER (PARTITION BY campaignId) AS medianRevenue
FROM {{stored_clicks}}, LATERAL {{exact_amount}}
WHERE revenue > 0 AND revenue < 1e9
QUALIFY amount > 10 * medianRevenue::VARCHAR::DECIMAL(28, 6)
