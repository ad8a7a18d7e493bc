WITH clicks AS {{silver_job}}
SELECT * FROM {{window_totals}}
