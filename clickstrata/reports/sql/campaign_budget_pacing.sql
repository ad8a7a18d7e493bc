WITH clicks AS {{stored_clicks}},
running AS (
    SELECT *, sum(amount) OVER (PARTITION BY campaignId, localDate ORDER BY windowEnd) AS spent
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, clickTS) + INTERVAL 5 MINUTE AS windowEnd
        FROM {{budgeted_clicks}}
    )
)
SELECT
    campaignId,
    localDate,
    sum(amount)::DECIMAL(28, 6) AS spend,
    exhaustedAt,
    count(*) FILTER (clickTS >= exhaustedAt) AS clicksAfter
FROM (
    SELECT *, min(windowEnd) FILTER (spent >= daily_budget) OVER whole_day AS exhaustedAt
    FROM running
    WINDOW whole_day AS (PARTITION BY campaignId, localDate)
)
GROUP BY campaignId, localDate, exhaustedAt
