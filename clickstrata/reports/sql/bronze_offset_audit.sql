WITH stored AS (
    SELECT topic, partition, "offset" AS place, count(*) AS copies FROM bronze_archive GROUP BY ALL
)
SELECT
    topic, partition,
    lag(place) OVER (PARTITION BY topic, partition ORDER BY place) + 1 AS firstOffset,
    place - 1 AS lastOffset,
    'missing' AS kind,
    place - firstOffset AS rowsAffected
FROM stored
QUALIFY rowsAffected > 0
UNION ALL
SELECT topic, partition, min(place), max(place), 'repeated', sum(copies - 1)::BIGINT
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY topic, partition ORDER BY place) AS run
    FROM stored
    WHERE copies > 1
)
GROUP BY topic, partition, run
