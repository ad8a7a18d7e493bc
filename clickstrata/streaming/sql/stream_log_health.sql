SELECT
    topic,
    partition,
    date_trunc('hour', kafka_timestamp) AS hourStart,
    count(*) AS messageCount,
    coalesce(sum(strlen(raw_json)), 0)::BIGINT AS payloadBytes,
    count(*) FILTER (NOT valid) AS rejectedCount,
    rejectedCount / messageCount AS rejectedShare,
    min("offset") AS firstOffset,
    max("offset") AS lastOffset
FROM {{logged_messages}}
GROUP BY 1, 2, 3
