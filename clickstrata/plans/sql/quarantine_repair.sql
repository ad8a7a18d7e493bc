WITH steps AS (
    SELECT
        (topic, partition, "offset") AS position,
        regexp_replace(raw_json, '^\s*\[\s*(\{[^{}]*\})\s*\]\s*$', '\1') AS unwrapped,
        if(len(regexp_extract_all(unwrapped, '(?i)"eventId"\s*:')) = 1,
           regexp_replace(unwrapped, '(?i)"eventId"\s*:', '"eventId":'), unwrapped) AS withEvent,
        if(len(regexp_extract_all(withEvent, '(?i)"campaignId"\s*:')) = 1,
           regexp_replace(withEvent, '(?i)"campaignId"\s*:', '"campaignId":'), withEvent)
            AS withCampaign,
        regexp_replace(withCampaign, '"cost"\s*:\s*"(-?\d+),(\d{1,2})"', '"cost":"\1.\2"', 'g')
            AS withCost,
        '"eventTime"\s*:\s*"(\d{13})"' AS epochTime,
        epoch_ms(TRY_CAST(regexp_extract(withCost, epochTime, 1) AS BIGINT)) AS instant,
        replace(strftime(instant, '"eventTime":"%Y-%m-%dT%H:%M:%S.%gZ"'), '.000Z', 'Z') AS isoTime
    FROM {{silver_quarantine}}
)
SELECT
    eventId, userId, adId, campaignId, country, device, eventTime, cost,
    clickTS, clickDate, revenue
FROM (
    SELECT position, coalesce(regexp_replace(withCost, epochTime, isoTime, 'g'), withCost) AS raw_json
    FROM steps
), LATERAL {{parsed_payload}}
WHERE valid AND eventId NOT IN (SELECT eventId FROM {{silver_job}})
QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY position) = 1
