SELECT DISTINCT list_name, ticker FROM watchlists
WHERE starts_with(list_name, 'sel_') AND ticker NOT IN (SELECT ticker FROM {{land_price_downloads}})
