SELECT
    hourStart,
    row_number() OVER (
        PARTITION BY hourStart ORDER BY spend DESC, clickCount DESC, campaignId
    )::INT AS place,
    campaignId, clickCount, spend
FROM (
    SELECT
        date_trunc('hour', clickTS) AS hourStart,
        campaignId,
        count(*) AS clickCount,
        sum(amount)::DECIMAL(28, 6) AS spend
    FROM {{stored_clicks}}, LATERAL {{exact_amount}}
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
