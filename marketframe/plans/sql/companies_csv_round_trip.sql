SELECT * FROM {{company_dimension}}
