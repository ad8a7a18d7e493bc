SELECT
    topic, partition, "offset",
    make_timestamp(epoch_us("timestamp")) AS kafka_timestamp,
    decode(key) AS kafka_key,
    decode(value) AS raw_json
FROM click_log
