SELECT
    campaignId,
    clickTS::DATE AS day,
    count(*) AS clickCount,
    count(*) FILTER (copy > 1) AS surplusClicks,
    coalesce(sum(revenue) FILTER (copy > 1 AND isfinite(revenue)), 0) AS surplusRevenue
FROM {{ranked_copies}}
GROUP BY ALL
