SELECT
    campaignId,
    grain,
    date_trunc(grain, windowStart)::TIMESTAMP AS periodStart,
    sum(clicks)::BIGINT AS clickCount,
    sum(totalRevenue) AS totalRevenue,
    max(clicks) AS peakClicks,
    first(windowStart ORDER BY clicks DESC, windowStart) AS peakWindowStart
FROM (
    SELECT * RENAME (clickCount AS clicks), unnest(['hour', 'day', 'week', 'month']) AS grain
    FROM {{gold_job}}
)
GROUP BY ALL
