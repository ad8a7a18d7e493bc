SELECT
    *,
    CASE WHEN advertiserId IS NOT NULL THEN sum(amount) OVER (PARTITION BY advertiserId, month)
    END::DECIMAL(28, 2) AS advertiserTotal
FROM (
    SELECT
        campaignId,
        date_trunc('month', clickTS)::DATE AS month,
        advertiserId,
        count(priced.amount) AS billedClicks,
        count(*) - count(priced.amount) AS unpricedClicks,
        round(coalesce(sum(priced.amount), 0), 2)::DECIMAL(28, 2) AS amount
    FROM {{silver_dedup}} LEFT JOIN campaigns USING (campaignId), LATERAL {{exact_amount}} AS priced
    GROUP BY ALL
)
