WITH clicks AS {{silver_job}}
SELECT userId, sessionStart, sessionEnd, clickCount FROM {{sessions_of_clicks}}
