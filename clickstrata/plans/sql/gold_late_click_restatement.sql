SELECT
    campaignId, windowStart, windowEnd,
    earlier.clickCount AS oldClickCount, later.clickCount AS newClickCount,
    earlier.totalRevenue AS oldRevenue, later.totalRevenue AS newRevenue
FROM {{gold_incremental_merge}} AS later
LEFT JOIN {{gold_job}} AS earlier USING (campaignId, windowStart, windowEnd)
WHERE later.clickCount IS DISTINCT FROM earlier.clickCount
    AND windowEnd <= (SELECT min(kafka_timestamp) FROM {{bronze_job}})
