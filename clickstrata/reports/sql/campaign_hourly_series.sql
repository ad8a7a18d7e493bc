WITH hours AS (
    SELECT
        campaignId,
        date_trunc('hour', clickTS) AS hourStart,
        count(*) AS clicks,
        sum(revenue) FILTER (isfinite(revenue)) AS revenue
    FROM {{stored_clicks}}
    GROUP BY ALL
), grid AS (
    SELECT campaignId, day + to_hours(unnest(range(24))) AS hourStart
    FROM (SELECT DISTINCT campaignId, hourStart::DATE AS day FROM hours)
)
SELECT
    campaignId,
    hourStart,
    coalesce(clicks, 0) AS clickCount,
    coalesce(revenue, 0) AS finiteRevenue,
    (sum(clickCount) OVER today)::BIGINT AS runningClicks,
    sum(finiteRevenue) OVER today AS runningRevenue
FROM grid
LEFT JOIN hours USING (campaignId, hourStart)
WINDOW today AS (PARTITION BY campaignId, hourStart::DATE ORDER BY hourStart)
