SELECT * FROM {{archived_messages}} ORDER BY "offset" DESC, topic, partition LIMIT 20
