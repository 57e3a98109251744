-- Tickers and clean bars per ticker type.
WITH b AS (SELECT ticker, count(*) AS n_bars FROM {{land_price_downloads}} GROUP BY ticker),
t AS {{ticker_type}}
SELECT t.ticker_type, count(*) AS n_tickers, CAST(sum(b.n_bars) AS BIGINT) AS n_bars
FROM b JOIN t ON t.ticker = b.ticker
GROUP BY t.ticker_type
