WITH clicks AS (FROM {{stored_clicks}} UNION ALL FROM {{silver_job}})
SELECT * FROM {{window_totals}}
