-- The true counts that the reach sketches estimate.
WITH visits AS (
    SELECT DISTINCT campaignId, clickTS::DATE AS seen, userId
    FROM {{stored_clicks}}
    WHERE userId IS NOT NULL
)
SELECT
    campaignId,
    day,
    count(*) FILTER (seen = day) AS dayUsers,
    count(DISTINCT userId) AS weekUsers
FROM (SELECT DISTINCT campaignId, seen AS day FROM visits) JOIN visits USING (campaignId)
WHERE seen BETWEEN day - 6 AND day
GROUP BY campaignId, day
