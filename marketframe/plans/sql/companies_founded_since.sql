SELECT * FROM {{company_dimension}} WHERE founded_year >= 2020
