WITH c AS (SELECT ticker, count(*) AS n_bars FROM {{land_price_downloads}} GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY n_bars DESC, ticker COLLATE "C") AS INTEGER) AS rank, ticker, n_bars
FROM c ORDER BY n_bars DESC, ticker COLLATE "C" LIMIT 30
