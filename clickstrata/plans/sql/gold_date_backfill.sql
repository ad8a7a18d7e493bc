WITH clicks AS (
    FROM {{stored_clicks}}
    UNION ALL
    FROM {{silver_job}} WHERE clickTS::DATE BETWEEN '2026-03-14' AND '2026-03-17'
)
SELECT *, windowStart::DATE AS windowDate FROM {{window_totals}}
