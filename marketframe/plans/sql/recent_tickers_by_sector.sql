SELECT c.sector, count(*) AS n
FROM {{ticker_means_since}} t JOIN {{company_dimension}} c ON c.ticker = t.ticker
WHERE c.sector IS NOT NULL GROUP BY c.sector
