WITH clicks AS {{stored_clicks}}
SELECT * FROM {{window_totals}}
