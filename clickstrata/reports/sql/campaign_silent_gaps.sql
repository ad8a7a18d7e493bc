SELECT
    campaignId,
    windowEnd AS gapStart,
    lead(windowStart) OVER (PARTITION BY campaignId ORDER BY windowStart) AS gapEnd,
    date_diff('minute', gapStart, gapEnd) // 5 AS emptyWindows
FROM {{gold_job}}
QUALIFY emptyWindows >= 12
