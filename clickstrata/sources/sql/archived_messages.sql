-- The stored bronze rows.
SELECT * REPLACE (make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp) FROM bronze_archive
