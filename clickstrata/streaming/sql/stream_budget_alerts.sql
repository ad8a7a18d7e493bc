WITH clicks AS {{silver_job}}
SELECT
    campaignId,
    localDate,
    sum(amount)::DECIMAL(28, 6) AS spend,
    CASE WHEN spend >= daily_budget THEN 'over' ELSE 'near' END AS level
FROM {{budgeted_clicks}}
GROUP BY campaignId, localDate, daily_budget
HAVING spend >= 0.8 * daily_budget
