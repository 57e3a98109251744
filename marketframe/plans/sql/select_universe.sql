WITH s AS {{selection}}
SELECT * FROM {{land_price_downloads}}
WHERE ticker IN (SELECT ticker FROM s)
   OR ((SELECT count(*) FROM s) = 0 AND ticker IN (SELECT ticker FROM {{company_dimension}}))
