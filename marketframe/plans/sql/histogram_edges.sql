-- Ten right-closed equal-width bins per series of (series, x) values.
WITH s AS (SELECT series, min(x) AS m, max(x) AS mx FROM hist_values GROUP BY series),
w AS (SELECT *, CASE WHEN m = 0 THEN CAST(0.001 AS DOUBLE) ELSE abs(m) * CAST(0.001 AS DOUBLE) END AS wd FROM s),
e AS (
    SELECT series, i,
        CASE WHEN m = mx THEN
                 CASE WHEN i = 10 THEN mx + wd ELSE i * (((mx + wd) - (m - wd)) / 10) + (m - wd) END
             WHEN i = 0 THEN m - (mx - m) * CAST(0.001 AS DOUBLE)
             WHEN i = 10 THEN mx
             ELSE i * ((mx - m) / 10) + m END AS edge
    FROM w, range(0, 11) r(i)
),
b AS (
    SELECT lo.series, CAST(lo.i + 1 AS INTEGER) AS bin, lo.edge AS lower, hi.edge AS upper
    FROM e lo JOIN e hi ON hi.series = lo.series AND hi.i = lo.i + 1
)
SELECT b.series, b.bin, b.lower, b.upper,
    (SELECT count(*) FROM hist_values v
      WHERE v.series = b.series AND (b.bin = 1 OR v.x > b.lower) AND (b.bin = 10 OR v.x <= b.upper)) AS n
FROM b
