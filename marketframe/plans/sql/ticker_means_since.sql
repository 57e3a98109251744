SELECT ticker, avg(low) AS low, avg(high) AS high, avg(close) AS close
FROM {{land_price_downloads}} WHERE date >= DATE '2024-10-01' GROUP BY ticker
