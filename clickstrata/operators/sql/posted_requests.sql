-- Every request with its click fields; `object` is null if it is refused.
SELECT * FROM (
    SELECT
        request_id,
        make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM click_requests
), LATERAL {{click_fields}}
