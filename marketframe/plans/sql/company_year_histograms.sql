WITH c AS {{company_dimension}},
hist_values AS (
    SELECT 'founded' AS series, CAST(founded_year AS DOUBLE) AS x FROM c WHERE founded_year IS NOT NULL
    UNION ALL
    SELECT 'added', CAST(substr(date_added, 1, 4) AS DOUBLE) FROM c
    WHERE regexp_matches(substr(date_added, 1, 4), '^[0-9]{4}$')
),
h AS {{histogram_edges}}
SELECT series, bin, lower, upper, n FROM h
