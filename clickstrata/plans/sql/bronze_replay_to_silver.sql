SELECT
    eventId, userId, adId, campaignId, country, device, eventTime, cost,
    clickTS, clickDate, revenue
FROM (SELECT DISTINCT * FROM bronze_archive), LATERAL {{parsed_payload}}
WHERE valid AND eventId NOT IN (SELECT eventId FROM silver_history)
