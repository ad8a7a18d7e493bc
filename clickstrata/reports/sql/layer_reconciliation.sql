SELECT
    campaignId,
    clickTS::DATE AS day,
    count(*) AS bronzeClicks,
    count(*) FILTER (kafka_timestamp < '2026-03-28') AS silverClicks,
    count(*) FILTER (kafka_timestamp < '2026-03-26') AS goldClicks,
    CASE
        WHEN silverClicks < bronzeClicks THEN 'silver_behind'
        WHEN goldClicks < silverClicks THEN 'gold_behind'
        ELSE 'ok'
    END AS status
FROM {{logged_messages}}
WHERE valid
GROUP BY 1, 2
