-- The stored clicks, numbered within their eventId from the original on.
SELECT
    *,
    count(*) OVER (PARTITION BY eventId) AS copies,
    row_number() OVER (
        PARTITION BY eventId
        ORDER BY clickTS, userId NULLS FIRST, adId NULLS FIRST, campaignId, country NULLS FIRST,
            device NULLS FIRST, eventTime, cost, clickDate, revenue
    ) AS copy
FROM {{stored_clicks}}
