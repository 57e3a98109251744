-- Labelled per-ticker features of every clean bar.
WITH bars AS {{land_price_downloads}},
regions AS (
    SELECT ticker,
        min(CASE list_name WHEN 'us_stocks' THEN 0 WHEN 'eu_stocks' THEN 1 WHEN 'india_stocks' THEN 2 END) AS rk
    FROM watchlists
    WHERE list_name IN ('us_stocks', 'eu_stocks', 'india_stocks')
    GROUP BY ticker
),
b1 AS (
    SELECT date, ticker, open, high, low, close, volume,
        close / nullif(lag(close, 1) OVER w, 0) AS growth_1d,
        close / nullif(lag(close, 3) OVER w, 0) AS growth_3d,
        close / nullif(lag(close, 7) OVER w, 0) AS growth_7d,
        close / nullif(lag(close, 30) OVER w, 0) AS growth_30d,
        close / nullif(lag(close, 90) OVER w, 0) AS growth_90d,
        close / nullif(lag(close, 365) OVER w, 0) AS growth_365d,
        lead(close, 30) OVER w / nullif(close, 0) AS growth_future_30d,
        CASE WHEN count(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
             THEN avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma10,
        CASE WHEN count(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
             THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma20,
        last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
b2 AS (
    SELECT *, filled / nullif(lag(filled, 1) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_returns
    FROM b1
),
b3 AS (
    SELECT *,
        CASE WHEN count(daily_returns) OVER w30 = 30 THEN stddev_samp(daily_returns) OVER w30 * sqrt(252) END AS volatility
    FROM b2
    WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT b3.date, b3.ticker, open, high, low, close, volume,
    CASE r.rk WHEN 0 THEN 'US' WHEN 1 THEN 'EU' WHEN 2 THEN 'INDIA'
         ELSE CASE WHEN length(b3.ticker) > 6 AND substr(b3.ticker, 4, 1) = '-' THEN 'CRYPTO' ELSE 'ERROR' END
    END AS ticker_type,
    CAST(year(date) AS INTEGER) AS year,
    CAST(month(date) AS INTEGER) AS month,
    CAST(isodow(date) - 1 AS INTEGER) AS weekday,
    growth_1d, growth_3d, growth_7d, growth_30d, growth_90d, growth_365d, growth_future_30d,
    sma10, sma20,
    CASE WHEN sma10 > sma20 THEN 1 ELSE 0 END AS growing_moving_average,
    (high - low) / nullif(close, 0) AS high_minus_low_relative,
    daily_returns,
    volatility,
    CASE WHEN growth_future_30d > 1 THEN 1 ELSE 0 END AS is_positive_growth_30d_future,
    CASE WHEN volume > 0 THEN ln(volume) END AS ln_volume
FROM b3
LEFT JOIN regions r ON r.ticker = b3.ticker
