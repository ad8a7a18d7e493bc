WITH clicks AS (
    SELECT * FROM {{logged_messages}}
    WHERE valid AND abs(epoch_us(clickTS) - epoch_us(kafka_timestamp)) <= 300000000
)
SELECT * FROM {{window_totals}}
WHERE windowEnd <= (SELECT max(clickTS) FROM clicks) - INTERVAL 10 MINUTE
