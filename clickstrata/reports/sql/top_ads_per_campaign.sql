SELECT
    campaignId,
    row_number() OVER (PARTITION BY campaignId ORDER BY clickCount DESC, adId)::INT AS place,
    adId, clickCount, clickShare, averageCost
FROM (
    SELECT
        campaignId,
        adId,
        count(*) AS clickCount,
        count(*) / sum(count(*)) OVER (PARTITION BY campaignId) AS clickShare,
        avg(revenue) FILTER (isfinite(revenue)) AS averageCost
    FROM silver_history
    GROUP BY 1, 2
)
WHERE adId IS NOT NULL
QUALIFY place <= 3
