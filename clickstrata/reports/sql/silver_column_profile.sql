SELECT
    clickDate,
    fieldName,
    count(*) AS rowCount,
    count(*) FILTER (text IS NULL) AS nullCount,
    count(*) FILTER (text = '') AS emptyCount,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS paddedCount,
    count(DISTINCT text) AS distinctCount,
    max(length(text))::INT AS maxLength
FROM silver_history UNPIVOT INCLUDE NULLS (
    text FOR fieldName IN (eventId, userId, adId, campaignId, country, device, eventTime, cost)
)
GROUP BY ALL
