WITH c AS {{company_dimension}}
SELECT 'sector' AS attribute, sector AS value, count(*) AS n FROM c WHERE sector IS NOT NULL GROUP BY sector
UNION ALL
SELECT 'location', location, count(*) FROM c WHERE location IS NOT NULL GROUP BY location
