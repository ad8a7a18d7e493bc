-- The enclosing row's revenue in exact money, or null if it cannot be charged.
SELECT CASE WHEN abs(revenue) < 1e9 THEN revenue::VARCHAR::DECIMAL(28, 6) END AS amount
