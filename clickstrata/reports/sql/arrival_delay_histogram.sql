SELECT
    arrivalDate,
    CASE
        WHEN delay < -1000000 THEN 'early'
        WHEN delay < 15000000 THEN 'under_15s'
        WHEN delay < 300000000 THEN 'under_5m'
        WHEN delay < 3600000000 THEN 'under_1h'
        WHEN delay < 86400000000 THEN 'under_1d'
        ELSE 'older'
    END AS band,
    count(*) AS clickCount,
    count(*) / sum(count(*)) OVER (PARTITION BY arrivalDate) AS share
FROM (
    SELECT
        kafka_timestamp::DATE AS arrivalDate,
        epoch_us(kafka_timestamp) - epoch_us(clickTS) AS delay
    FROM {{logged_messages}}
    WHERE valid
)
GROUP BY 1, 2
