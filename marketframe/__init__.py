"""marketframe: daily market-price analytics as Spark DataFrame jobs.

The library lands raw price downloads into a keyed bar table, parses company
lists, derives per-ticker indicators and model features, fits tree
classifiers with Spark ML and evaluates their signals as trades.  Every
operator takes and returns DataFrames; the work is partitioned by ticker (or
by ticker and date) so it scales with the number of symbols.
"""

__version__ = "0.1.0"
