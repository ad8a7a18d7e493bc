WITH RECURSIVE clicks AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY userId, campaignId, adId ORDER BY clickTS, revenue) AS turn
    FROM {{stored_clicks}}
), settled AS (
    SELECT *, true AS billable, clickTS AS lastBilled
    FROM clicks
    WHERE turn = 1 OR userId IS NULL OR adId IS NULL
    UNION ALL
    SELECT
        clicks.*,
        clicks.clickTS >= lastBilled + INTERVAL 60 SECOND AS due,
        CASE WHEN due THEN clicks.clickTS ELSE lastBilled END
    FROM settled JOIN clicks USING (userId, campaignId, adId)
    WHERE clicks.turn = settled.turn + 1
)
SELECT
    campaignId,
    clickTS::DATE AS day,
    count(*) AS clickCount,
    count(*) FILTER (billable) AS billableClicks,
    coalesce(sum(revenue) FILTER (billable AND isfinite(revenue)), 0) AS billableRevenue
FROM settled
GROUP BY ALL
