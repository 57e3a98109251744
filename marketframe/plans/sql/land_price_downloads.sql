-- One clean bar per (date, ticker): copies once, NaN as NULL, all-NULL bars
-- dropped, then the bar of the newest request wins.
WITH cleaned AS (
    SELECT DISTINCT
        b.request_id,
        r.requested_at,
        b.date,
        b.ticker,
        CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
        CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
        CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
        CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
        CAST(round(CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END) AS BIGINT) AS volume
    FROM bar_downloads b
    JOIN download_requests r ON r.request_id = b.request_id
),
priced AS (
    SELECT * FROM cleaned
    WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
)
SELECT date, ticker, open, high, low, close, volume
FROM priced
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY requested_at DESC, request_id DESC) = 1
