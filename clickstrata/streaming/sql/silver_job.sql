SELECT * EXCLUDE (topic, partition, "offset") FROM {{stream_bronze_to_silver}}
