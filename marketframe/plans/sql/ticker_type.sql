-- Region list membership first, then the crypto shape, else ERROR.
WITH t AS (SELECT DISTINCT ticker FROM {{land_price_downloads}}),
regions AS (
    SELECT ticker,
        min(CASE list_name WHEN 'us_stocks' THEN 0 WHEN 'eu_stocks' THEN 1 WHEN 'india_stocks' THEN 2 END) AS rk
    FROM watchlists
    WHERE list_name IN ('us_stocks', 'eu_stocks', 'india_stocks')
    GROUP BY ticker
)
SELECT t.ticker,
    CASE r.rk WHEN 0 THEN 'US' WHEN 1 THEN 'EU' WHEN 2 THEN 'INDIA'
         ELSE CASE WHEN length(t.ticker) > 6 AND substr(t.ticker, 4, 1) = '-' THEN 'CRYPTO' ELSE 'ERROR' END
    END AS ticker_type
FROM t LEFT JOIN regions r ON r.ticker = t.ticker
