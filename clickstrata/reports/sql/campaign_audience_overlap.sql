WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaignId) AS users
    FROM (SELECT DISTINCT campaignId, userId FROM silver_history WHERE userId IS NOT NULL)
)
SELECT
    a.campaignId AS campaignA, b.campaignId AS campaignB, a.users AS usersA, b.users AS usersB,
    count(*) AS sharedUsers,
    count(*) / (a.users + b.users - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b USING (userId)
WHERE a.campaignId < b.campaignId
GROUP BY 1, 2, 3, 4
