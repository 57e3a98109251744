WITH c AS (SELECT value, n FROM {{company_value_counts}} WHERE attribute = 'location')
SELECT CAST(row_number() OVER (ORDER BY n DESC, value COLLATE "C") AS INTEGER) AS rank, value AS location, n
FROM c ORDER BY n DESC, value COLLATE "C" LIMIT 10
