SELECT * FROM {{land_price_downloads}} ORDER BY ticker COLLATE "C", date LIMIT 1000
