SELECT
    userId,
    max(inMinute) AS peakClicks,
    first(clickTS ORDER BY inMinute DESC, clickTS) AS peakStart,
    count(*) AS totalClicks
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY userId ORDER BY epoch_us(clickTS)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS inMinute
    FROM (SELECT DISTINCT userId, eventId, clickTS FROM {{stored_clicks}} WHERE userId IS NOT NULL)
)
GROUP BY userId
HAVING peakClicks >= 6
