-- What compaction must leave unchanged.
SELECT
    clickDate,
    count(*) AS rowCount,
    count(DISTINCT eventId) AS eventCount,
    min(clickTS) AS firstClick,
    max(clickTS) AS lastClick
FROM {{stored_clicks}}
GROUP BY ALL
