WITH hist_values AS (SELECT 'close' AS series, close AS x FROM {{ticker_means_since}} WHERE close IS NOT NULL),
h AS {{histogram_edges}}
SELECT bin, lower, upper, n FROM h
