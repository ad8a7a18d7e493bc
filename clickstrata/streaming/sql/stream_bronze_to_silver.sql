SELECT
    topic, partition, "offset",
    eventId, userId, adId, campaignId, country, device, eventTime, cost,
    clickTS, clickDate, revenue
FROM {{logged_messages}}
WHERE valid
