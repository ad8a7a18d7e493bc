SELECT
    campaignId, country, device,
    count(*) AS clickCount,
    count(DISTINCT userId) AS userCount,
    coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS finiteRevenue
FROM (
    SELECT * REPLACE (
        coalesce(nullif(translate(trim(country, ' '), abc, upper(abc)), ''), 'unknown') AS country,
        coalesce(nullif(translate(trim(device, ' '), upper(abc), abc), ''), 'unknown') AS device
    )
    FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS abc FROM silver_history)
)
GROUP BY CUBE (campaignId, country, device)
HAVING count(*) > 0
