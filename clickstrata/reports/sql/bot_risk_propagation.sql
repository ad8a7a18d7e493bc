WITH RECURSIVE marks AS (
    SELECT userId, first(is_bot ORDER BY reviewed_at DESC, review_id DESC)::DOUBLE AS mark
    FROM bot_reviews
    WHERE is_bot IS NOT NULL
    GROUP BY userId
), edges AS (
    SELECT DISTINCT userId, adId, coalesce(mark, 0) AS mark
    FROM silver_history LEFT JOIN marks USING (userId)
    WHERE userId IS NOT NULL AND adId IS NOT NULL
), risks AS (
    SELECT userId, adId, mark, 0 AS step, 0::DOUBLE AS adRisk, mark AS userRisk FROM edges
    UNION ALL
    SELECT *, 0.2 * mark + 0.8 * avg(adRisk) OVER (PARTITION BY userId)
    FROM (
        SELECT userId, adId, mark, step + 1, avg(userRisk) OVER (PARTITION BY adId) AS adRisk
        FROM risks
        WHERE step < 10
    )
)
SELECT 'user' AS kind, userId AS nodeId, any_value(userRisk) AS risk
FROM risks
WHERE step = 10
GROUP BY userId
UNION ALL
SELECT 'ad', adId, any_value(adRisk) FROM risks WHERE step = 10 GROUP BY adId
