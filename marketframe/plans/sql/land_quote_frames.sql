-- Newest vintage per (date, ticker) over frames and downloads; downloads win ties.
WITH frames AS (
    SELECT date, ticker, open, high, low, close, volume, fetched_at AS vintage, 0 AS source, frame_id AS source_id
    FROM {{quotes_wide_to_long}}
),
downloads AS (
    SELECT DISTINCT b.date, b.ticker,
        CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
        CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
        CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
        CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
        CAST(round(CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END) AS BIGINT) AS volume,
        r.requested_at AS vintage, 1 AS source, b.request_id AS source_id
    FROM bar_downloads b JOIN download_requests r ON r.request_id = b.request_id
),
c AS (
    SELECT * FROM frames
    UNION ALL
    SELECT * FROM downloads
    WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
)
SELECT date, ticker, open, high, low, close, volume FROM c
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY vintage DESC, source DESC, source_id DESC) = 1
