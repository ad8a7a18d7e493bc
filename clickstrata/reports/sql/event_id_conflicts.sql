SELECT
    eventId,
    count(*) AS rowCount,
    count(DISTINCT (userId, adId, campaignId, country, device, cost)) AS variantCount,
    CASE
        WHEN variantCount > 1 THEN 'clash'
        WHEN count(DISTINCT clickTS) > 1 THEN 'resend'
        ELSE 'copy'
    END AS kind,
    min(clickTS) AS firstClick,
    max(clickTS) AS lastClick
FROM {{stored_clicks}}
GROUP BY eventId
HAVING count(*) > 1
