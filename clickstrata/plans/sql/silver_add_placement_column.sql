SELECT *, NULL AS placement FROM {{stored_clicks}}
UNION ALL
SELECT
    eventId, userId, adId, campaignId, country, device, eventTime, cost,
    clickTS, clickDate, revenue, placement
FROM {{logged_messages}}
WHERE valid
