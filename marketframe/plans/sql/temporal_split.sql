-- train / validation / test by exact fractions of the global calendar span.
WITH f AS (SELECT date, ticker FROM {{land_price_downloads}}),
bounds AS (SELECT min(date) AS m, max(date) AS mx FROM f)
SELECT f.date, f.ticker,
    CASE WHEN 10 * (f.date - b.m) <= 7 * (b.mx - b.m) THEN 'train'
         WHEN 100 * (f.date - b.m) <= 85 * (b.mx - b.m) THEN 'validation'
         ELSE 'test' END AS split
FROM f CROSS JOIN bounds b
