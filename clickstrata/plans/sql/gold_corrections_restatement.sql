SELECT
    campaignId,
    clickTS::DATE AS day,
    count(*) FILTER (NOT corrected) AS oldClickCount,
    count(*) FILTER (corrected) AS newClickCount,
    newClickCount - oldClickCount AS clickChange,
    coalesce(sum(amount) FILTER (NOT corrected), 0)::DECIMAL(28, 6) AS oldRevenue,
    coalesce(sum(amount) FILTER (corrected), 0)::DECIMAL(28, 6) AS newRevenue,
    (newRevenue - oldRevenue)::DECIMAL(28, 6) AS revenueChange
FROM (
    SELECT false AS corrected, * FROM {{stored_clicks}}
    UNION ALL
    SELECT true, * FROM {{silver_corrections_merge}}
), LATERAL {{exact_amount}}
GROUP BY 1, 2
HAVING clickChange != 0 OR revenueChange != 0
