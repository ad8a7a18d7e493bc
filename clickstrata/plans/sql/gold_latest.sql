SELECT * FROM {{gold_job}} ORDER BY windowStart DESC, campaignId LIMIT 20
