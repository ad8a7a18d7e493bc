SELECT topic, partition, "offset", eventId, userId, adId, clickTS
FROM {{stream_bronze_to_silver}}
WHERE userId IS NOT NULL AND adId IS NOT NULL
QUALIFY clickTS <= INTERVAL 60 SECOND + lag(clickTS) OVER (
    PARTITION BY userId, adId ORDER BY clickTS, topic, partition, "offset"
)
