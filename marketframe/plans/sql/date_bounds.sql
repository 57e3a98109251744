SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars
FROM {{land_price_downloads}} GROUP BY ROLLUP (ticker)
