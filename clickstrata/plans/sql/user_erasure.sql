WITH layers AS (
    SELECT 'silver' AS layer, clickDate AS day, userId FROM silver_history
    UNION ALL
    SELECT 'bronze', kafka_timestamp::DATE, userId
    FROM {{archived_messages}}, LATERAL {{parsed_payload}}
)
SELECT
    layer,
    day,
    count(erased.userId) AS erasedRows,
    count(*) - count(erased.userId) AS keptRows
FROM layers
LEFT JOIN (SELECT DISTINCT userId FROM erasure_requests) AS erased ON erased.userId = layers.userId
GROUP BY ALL
