-- The click fields of the enclosing row's JSON `object`; a repeated key's last value wins.
SELECT
    texts[list_position(keys, 'eventId')] AS eventId,
    texts[list_position(keys, 'userId')] AS userId,
    texts[list_position(keys, 'adId')] AS adId,
    texts[list_position(keys, 'campaignId')] AS campaignId,
    texts[list_position(keys, 'country')] AS country,
    texts[list_position(keys, 'device')] AS device,
    texts[list_position(keys, 'eventTime')] AS eventTime,
    texts[list_position(keys, 'cost')] AS cost,
    texts[list_position(keys, 'placement')] AS placement
FROM (
    SELECT
        list_reverse(json_keys(object)) AS keys,
        list_reverse(json_extract_string(object, '$.*')) AS texts
)
