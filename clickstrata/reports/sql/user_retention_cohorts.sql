WITH clicks AS (
    SELECT userId, clickTS::DATE AS day, min(day) OVER (PARTITION BY userId) AS cohortDate
    FROM {{stored_clicks}}
    WHERE userId IS NOT NULL
), cohorts AS (SELECT cohortDate, count(DISTINCT userId) AS cohortSize FROM clicks GROUP BY ALL)
SELECT
    cohortDate,
    (day - cohortDate)::INT AS daysSince,
    count(DISTINCT userId) AS activeUsers,
    cohortSize,
    activeUsers / cohortSize AS retention
FROM clicks JOIN cohorts USING (cohortDate)
GROUP BY 1, 2, 4
