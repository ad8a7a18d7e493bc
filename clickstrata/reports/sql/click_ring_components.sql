WITH RECURSIVE visits AS (
    SELECT DISTINCT userId, adId, time_bucket(INTERVAL 10 SECOND, clickTS) AS slot
    FROM {{stored_clicks}}
), links AS (
    SELECT a.userId, b.userId AS other
    FROM visits AS a JOIN visits AS b USING (adId, slot)
    WHERE a.userId <> b.userId
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    FROM links
    UNION
    SELECT reached.userId, links.other FROM reached JOIN links ON links.userId = reached.other
)
SELECT *
FROM (SELECT userId, min(other) AS ringId, count(*) AS ringSize FROM reached GROUP BY ALL)
JOIN (SELECT userId, count(*) AS linkCount FROM links GROUP BY ALL) USING (userId)
