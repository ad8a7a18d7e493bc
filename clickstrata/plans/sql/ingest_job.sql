SELECT
    'ad-clicks' AS topic,
    NULL::VARCHAR AS key,
    json_object(
        'eventId', eventId, 'userId', userId, 'adId', adId, 'campaignId', campaignId,
        'country', country, 'device', device,
        'eventTime',
        regexp_replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), '(\.000)?000$', '') || 'Z',
        'cost', cost
    )::VARCHAR AS value
FROM {{posted_requests}}
WHERE object IS NOT NULL
