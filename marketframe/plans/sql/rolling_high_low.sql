-- Highest high and lowest low over each ticker's last 24 bars.
SELECT date, ticker,
    max(high) OVER w AS highest,
    min(low) OVER w AS lowest
FROM {{land_price_downloads}}
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
