SELECT run_id, ticker, count(*) AS requests FROM download_requests r
GROUP BY run_id, ticker
HAVING NOT bool_or(EXISTS (SELECT 1 FROM bar_downloads b WHERE b.request_id = r.request_id))
