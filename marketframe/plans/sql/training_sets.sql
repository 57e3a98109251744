-- Zero-filled model features with label and split.
WITH f AS {{feature_table}},
bounds AS (SELECT min(date) AS m, max(date) AS mx FROM f)
SELECT f.date, f.ticker,
    CASE WHEN 10 * (f.date - b.m) <= 7 * (b.mx - b.m) THEN 'train'
         WHEN 100 * (f.date - b.m) <= 85 * (b.mx - b.m) THEN 'validation'
         ELSE 'test' END AS split,
    CAST(is_positive_growth_30d_future AS INTEGER) AS label,
    CASE WHEN isfinite(growth_1d) THEN growth_1d ELSE 0 END AS growth_1d,
    CASE WHEN isfinite(growth_3d) THEN growth_3d ELSE 0 END AS growth_3d,
    CASE WHEN isfinite(growth_7d) THEN growth_7d ELSE 0 END AS growth_7d,
    CASE WHEN isfinite(growth_30d) THEN growth_30d ELSE 0 END AS growth_30d,
    CASE WHEN isfinite(growth_90d) THEN growth_90d ELSE 0 END AS growth_90d,
    CASE WHEN isfinite(growth_365d) THEN growth_365d ELSE 0 END AS growth_365d,
    CASE WHEN isfinite(sma10) THEN sma10 ELSE 0 END AS sma10,
    CASE WHEN isfinite(sma20) THEN sma20 ELSE 0 END AS sma20,
    CAST(growing_moving_average AS DOUBLE) AS growing_moving_average,
    CASE WHEN isfinite(high_minus_low_relative) THEN high_minus_low_relative ELSE 0 END AS high_minus_low_relative,
    CASE WHEN isfinite(volatility) THEN volatility ELSE 0 END AS volatility,
    CASE WHEN isfinite(ln_volume) THEN ln_volume ELSE 0 END AS ln_volume
FROM f CROSS JOIN bounds b
