SELECT
    campaignId,
    day,
    count(*) AS reach,
    count(*) FILTER (visit = 1) AS newUsers,
    count(*) FILTER (events >= 2) AS repeatUsers,
    avg(events) AS frequency
FROM (
    SELECT
        campaignId,
        userId,
        clickTS::DATE AS day,
        count(DISTINCT eventId) AS events,
        row_number() OVER (PARTITION BY campaignId, userId ORDER BY day) AS visit
    FROM {{stored_clicks}}
    WHERE userId IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY ALL
