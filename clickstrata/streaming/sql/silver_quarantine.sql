SELECT
    topic, partition, "offset",
    CASE
        WHEN coalesce(raw_json, '') = '' THEN 'no_payload'
        WHEN object IS NULL THEN 'not_object'
        WHEN eventId IS NULL THEN 'no_event_id'
        WHEN campaignId IS NULL THEN 'no_campaign_id'
        WHEN clickTS IS NULL OR clickDate IS NULL THEN 'bad_time'
        ELSE 'bad_cost'
    END AS reason,
    raw_json
FROM {{logged_messages}}
WHERE NOT valid
