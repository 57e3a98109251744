-- Frame entries, first entry per ticker, copies once, cleaned like downloads.
WITH f AS (SELECT DISTINCT ON (frame_id, date) * FROM quote_frames),
e AS (SELECT frame_id, fetched_at, date, unnest(quotes) AS q, unnest(range(len(quotes))) AS pos FROM f),
firsts AS (
    SELECT * FROM e WHERE q.ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY frame_id, date, q.ticker ORDER BY pos) = 1
),
cleaned AS (
    SELECT frame_id, fetched_at, date, q.ticker AS ticker,
        CASE WHEN isnan(q.open) THEN NULL ELSE q.open END AS open,
        CASE WHEN isnan(q.high) THEN NULL ELSE q.high END AS high,
        CASE WHEN isnan(q.low) THEN NULL ELSE q.low END AS low,
        CASE WHEN isnan(q.close) THEN NULL ELSE q.close END AS close,
        CAST(round(CASE WHEN isnan(q.volume) THEN NULL ELSE q.volume END) AS BIGINT) AS volume
    FROM firsts
)
SELECT * FROM cleaned
WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
