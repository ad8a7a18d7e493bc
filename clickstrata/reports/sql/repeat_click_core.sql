WITH RECURSIVE peeled AS (
    SELECT userId, adId, false AS settled
    FROM silver_history
    WHERE userId IS NOT NULL AND adId IS NOT NULL
    GROUP BY userId, adId
    HAVING count(DISTINCT eventId) >= 2
    UNION ALL
    SELECT userId, adId, bool_and(stays) OVER ()
    FROM (
        SELECT
            userId,
            adId,
            count(*) OVER (PARTITION BY userId) >= 3
                AND count(*) OVER (PARTITION BY adId) >= 3 AS stays
        FROM peeled
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT 'user' AS kind, userId AS nodeId, count(*) AS coreTies FROM peeled WHERE settled GROUP BY ALL
UNION ALL
SELECT 'ad', adId, count(*) FROM peeled WHERE settled GROUP BY ALL
