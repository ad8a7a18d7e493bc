-- The enclosing statement's priced `clicks` on campaigns with a budget, with their local date.
SELECT
    campaignId, clickTS, daily_budget, amount,
    timezone(coalesce(zones.name, 'UTC'), timezone('UTC', clickTS))::DATE AS localDate
FROM clicks
JOIN campaigns USING (campaignId)
LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone, LATERAL {{exact_amount}}
WHERE daily_budget IS NOT NULL AND amount IS NOT NULL
