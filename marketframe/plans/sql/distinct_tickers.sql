WITH b AS {{land_price_downloads}}
SELECT ticker, max(date) = (SELECT max(date) FROM b) AS on_latest_date FROM b GROUP BY ticker
