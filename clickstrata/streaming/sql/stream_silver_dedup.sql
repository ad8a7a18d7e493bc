SELECT
    eventId, userId, adId, campaignId, country, device, eventTime, cost,
    clickTS, clickDate, revenue
FROM {{logged_messages}}
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY eventId ORDER BY kafka_timestamp, topic, partition, "offset"
) = 1
