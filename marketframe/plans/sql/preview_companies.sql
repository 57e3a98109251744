SELECT * FROM {{company_dimension}} ORDER BY ticker COLLATE "C" LIMIT 30
