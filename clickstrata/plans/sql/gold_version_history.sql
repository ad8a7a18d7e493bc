SELECT
    versionDate,
    campaignId,
    count(DISTINCT time_bucket(INTERVAL 5 MINUTE, clickTS)) AS windowCount,
    count(*) AS clickCount,
    sum(revenue) AS totalRevenue
FROM (SELECT DISTINCT kafka_timestamp::DATE AS versionDate FROM {{bronze_job}})
JOIN {{logged_messages}} ON kafka_timestamp::DATE <= versionDate
WHERE valid
GROUP BY ALL
