WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY adId) AS users
    FROM (SELECT DISTINCT adId, userId FROM silver_history WHERE userId IS NOT NULL)
    QUALIFY users >= 5
)
SELECT a.adId AS adA, b.adId AS adB, count(*) / (a.users + b.users - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b USING (userId)
WHERE a.adId < b.adId
GROUP BY a.adId, b.adId, a.users, b.users
HAVING similarity >= 0.6
