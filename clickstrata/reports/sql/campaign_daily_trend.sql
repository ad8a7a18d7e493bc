WITH days AS (
    SELECT
        campaignId,
        clickTS::DATE AS day,
        count(*) AS clickCount,
        coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS finiteRevenue
    FROM {{stored_clicks}}
    GROUP BY ALL
)
SELECT
    today.*,
    coalesce(max(past.clickCount) FILTER (past.day = today.day - 1), 0) AS previousDayClicks,
    coalesce(max(past.clickCount) FILTER (past.day = today.day - 7), 0) AS previousWeekClicks,
    today.clickCount / nullif(previousWeekClicks, 0) AS weekRatio,
    sum(past.finiteRevenue) FILTER (past.day > today.day - 7) AS trailingRevenue
FROM days AS today
JOIN days AS past
    ON past.campaignId = today.campaignId AND past.day BETWEEN today.day - 7 AND today.day
GROUP BY 1, 2, 3, 4
