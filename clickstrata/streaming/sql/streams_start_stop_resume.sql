SELECT
    'bronze' AS layer,
    kafka_timestamp::DATE AS day,
    count(*) AS rowCount,
    count(DISTINCT (topic, partition, "offset")) AS distinctCount
FROM {{bronze_job}}
GROUP BY ALL
UNION ALL
SELECT 'silver', clickDate, count(*), count(DISTINCT eventId) FROM {{silver_job}} GROUP BY ALL
