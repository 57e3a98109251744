SELECT *, CAST(weekofyear(date) AS INTEGER) AS week_number
FROM {{land_price_downloads}} WHERE date >= DATE '2024-10-01'
