-- The sessions of the enclosing statement's `clicks`.
SELECT
    userId,
    min(clickTS) AS sessionStart,
    max(clickTS) AS sessionEnd,
    count(*) AS clickCount,
    count(DISTINCT campaignId) AS campaignCount,
    coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS finiteRevenue
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userId ORDER BY clickTS) AS session
    FROM (
        SELECT *, clickTS > lag(clickTS) OVER in_order + INTERVAL 30 MINUTE AS opens
        FROM clicks
        WHERE userId IS NOT NULL
        WINDOW in_order AS (PARTITION BY userId ORDER BY clickTS)
    )
)
GROUP BY userId, session
