WITH winners AS {{winning_corrections}}
SELECT * FROM {{stored_clicks}} WHERE eventId NOT IN (SELECT eventId FROM winners)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, issued_at, change_type) FROM winners WHERE change_type = 'upsert'
