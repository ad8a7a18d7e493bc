-- The stored silver clicks.
SELECT * REPLACE (make_timestamp(epoch_us(clickTS)) AS clickTS) FROM silver_history
