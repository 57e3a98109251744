WITH c AS {{company_dimension}}, p AS {{land_price_downloads}}
SELECT 'companies' AS table_name, 'ticker' AS column_name, 'string' AS data_type, count(ticker) AS non_null, count(*) AS rows FROM c
UNION ALL SELECT 'companies', 'company', 'string', count(company), count(*) FROM c
UNION ALL SELECT 'companies', 'sector', 'string', count(sector), count(*) FROM c
UNION ALL SELECT 'companies', 'location', 'string', count(location), count(*) FROM c
UNION ALL SELECT 'companies', 'founded_year', 'int', count(founded_year), count(*) FROM c
UNION ALL SELECT 'companies', 'date_added', 'string', count(date_added), count(*) FROM c
UNION ALL SELECT 'prices', 'date', 'date', count(date), count(*) FROM p
UNION ALL SELECT 'prices', 'ticker', 'string', count(ticker), count(*) FROM p
UNION ALL SELECT 'prices', 'open', 'double', count(open), count(*) FROM p
UNION ALL SELECT 'prices', 'high', 'double', count(high), count(*) FROM p
UNION ALL SELECT 'prices', 'low', 'double', count(low), count(*) FROM p
UNION ALL SELECT 'prices', 'close', 'double', count(close), count(*) FROM p
UNION ALL SELECT 'prices', 'volume', 'bigint', count(volume), count(*) FROM p
