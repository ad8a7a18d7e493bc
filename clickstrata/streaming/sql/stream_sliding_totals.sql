SELECT
    campaignId,
    time_bucket(INTERVAL 5 MINUTE, clickTS) - to_minutes(back) AS windowStart,
    windowStart + INTERVAL 1 HOUR AS windowEnd,
    count(*) AS clickCount,
    coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS finiteRevenue
FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM {{silver_job}})
GROUP BY 1, 2
