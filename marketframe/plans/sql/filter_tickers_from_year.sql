SELECT * FROM {{land_price_downloads}}
WHERE date >= DATE '2015-01-01' AND ticker IN (SELECT ticker FROM {{selection}})
