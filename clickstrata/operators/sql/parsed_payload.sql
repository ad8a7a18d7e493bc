-- The enclosing row's raw_json read leniently, typed and judged.
SELECT *, eventId IS NOT NULL AND campaignId IS NOT NULL AND clickTS IS NOT NULL
    AND clickDate IS NOT NULL AND revenue IS NOT NULL AS valid
FROM (
    SELECT CASE
        WHEN json_valid(braced) THEN braced
        WHEN json_valid(replace(braced, '''', '"')) THEN replace(braced, '''', '"')
    END AS object
    FROM (SELECT regexp_extract(raw_json, '(?s)^\s*\{.*\}') AS braced)
), LATERAL {{click_fields}}, LATERAL {{typed_columns}}
