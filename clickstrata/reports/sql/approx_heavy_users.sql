SELECT userId, count(*) AS estimatedClicks, (sum(count(*)) OVER ())::BIGINT AS totalClicks
FROM silver_history
WHERE userId IS NOT NULL
GROUP BY userId
QUALIFY 500 * estimatedClicks >= totalClicks
