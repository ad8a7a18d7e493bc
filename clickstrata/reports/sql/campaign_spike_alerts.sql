WITH gold AS {{gold_job}}
SELECT
    present.campaignId,
    present.windowStart,
    present.clickCount,
    coalesce(sum(past.clickCount), 0)::BIGINT AS priorHourClicks
FROM gold AS present
LEFT JOIN gold AS past
    ON past.campaignId = present.campaignId
    AND past.windowStart >= present.windowStart - INTERVAL 1 HOUR
    AND past.windowStart < present.windowStart
WHERE present.clickCount >= 10
GROUP BY 1, 2, 3
HAVING 12 * present.clickCount > 5 * priorHourClicks
