-- Cleaned bars of the first run that returned any (copies once), one row per (date, ticker).
SELECT DISTINCT b.date, b.ticker,
    CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
    CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
    CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
    CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
    CAST(round(CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END) AS BIGINT) AS volume
FROM bar_downloads b JOIN download_requests r ON r.request_id = b.request_id
WHERE r.run_id = (
    SELECT min(f.run_id) FROM download_requests f JOIN bar_downloads a ON a.request_id = f.request_id
    WHERE NOT (coalesce(isnan(a.open), true) AND coalesce(isnan(a.high), true)
               AND coalesce(isnan(a.low), true) AND coalesce(isnan(a.close), true)))
  AND NOT (coalesce(isnan(b.open), true) AND coalesce(isnan(b.high), true)
           AND coalesce(isnan(b.low), true) AND coalesce(isnan(b.close), true))
