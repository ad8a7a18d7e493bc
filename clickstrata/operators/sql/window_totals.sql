-- Gold over the enclosing statement's `clicks`.
SELECT
    campaignId,
    time_bucket(INTERVAL 5 MINUTE, clickTS) AS windowStart,
    windowStart + INTERVAL 5 MINUTE AS windowEnd,
    count(*) AS clickCount,
    sum(revenue) AS totalRevenue
FROM clicks
GROUP BY 1, 2
