-- Observed levels of the categorical variables, numbered in text order.
WITH f AS {{feature_table}},
pairs AS (
    SELECT 'month' AS variable, CAST(month AS VARCHAR) AS level FROM f
    UNION ALL SELECT 'weekday', CAST(weekday AS VARCHAR) FROM f
    UNION ALL SELECT 'ticker', ticker FROM f
    UNION ALL SELECT 'ticker_type', ticker_type FROM f
),
counts AS (SELECT variable, level, count(*) AS n_rows FROM pairs GROUP BY variable, level)
SELECT variable, level, variable || '_' || level AS column_name,
    CAST(row_number() OVER (PARTITION BY variable ORDER BY level COLLATE "C") - 1 AS INTEGER) AS idx,
    n_rows
FROM counts
