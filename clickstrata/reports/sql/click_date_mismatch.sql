SELECT
    campaignId,
    clickDate,
    clickTS::DATE AS utcDate,
    count(*) AS clickCount,
    coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS finiteRevenue
FROM {{stored_clicks}}
WHERE clickDate <> clickTS::DATE
GROUP BY ALL
