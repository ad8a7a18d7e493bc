WITH objects AS (SELECT kafka_timestamp, object FROM {{logged_messages}} WHERE object IS NOT NULL)
SELECT
    fieldName,
    count(*) AS messageCount,
    count(*) / (SELECT count(*) FROM objects) AS share,
    min(kafka_timestamp) AS firstSeen,
    max(kafka_timestamp) AS lastSeen,
    fieldName IN (
        'eventId', 'userId', 'adId', 'campaignId', 'country', 'device', 'eventTime', 'cost'
    ) AS inSchema
FROM (SELECT kafka_timestamp, unnest(list_distinct(json_keys(object))) AS fieldName FROM objects)
GROUP BY fieldName
