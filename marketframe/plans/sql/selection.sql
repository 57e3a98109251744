SELECT DISTINCT ticker FROM watchlists
WHERE list_name = (SELECT min(list_name) FROM watchlists WHERE starts_with(list_name, 'sel_'))
