"""Per-ticker indicators over row-counted windows.

Every window is partitioned by ticker and ordered by date, and all frames
count rows, not calendar days.  A clean bar table holds one row per trading
day, so a ticker's partition is bounded by the calendar span of the data (a
few thousand rows for daily bars), whatever the number of tickers.  All
windows that share the (ticker, date) order are placed in one ``select`` so
Spark plans a single exchange and a single sort for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.scalar import ratio

EMA_ALPHA = 2.0 / 21.0  # span 20


def by_ticker() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def last_rows(n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return by_ticker().rowsBetween(-(n - 1), 0)


def rolling_mean(c: str, n: int) -> Column:
    """Mean of the non-NULL values among the last ``n`` rows (NULL if none)."""
    return F.avg(c).over(last_rows(n))


def strict_rolling_mean(c: str, n: int) -> Column:
    """Mean of the last ``n`` rows, NULL unless all ``n`` rows exist and are non-NULL."""
    w = last_rows(n)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def strict_rolling_stddev(c: str | Column, n: int) -> Column:
    """Sample standard deviation of the last ``n`` values, NULL unless all ``n`` exist."""
    w = last_rows(n)
    return F.when(F.count(c).over(w) == n, F.stddev_samp(c).over(w))


def momentum(c: str = "close", n: int = 5) -> Column:
    return F.col(c) - F.lag(c, n).over(by_ticker())


def next_day_return(c: str = "close") -> Column:
    return ratio(F.lead(c, 1).over(by_ticker()), c) - F.lit(1.0)


def macd(c: str = "close", fast: int = 12, slow: int = 24) -> Column:
    """Difference of the simple rolling means over ``fast`` and ``slow`` rows."""
    return rolling_mean(c, fast) - rolling_mean(c, slow)


def rsi(open_: str = "open", close: str = "close", n: int = 24) -> Column:
    """Unsmoothed RSI of open-to-close moves over the last ``n`` rows.

    gain sums ``close - open`` of up bars, loss sums ``open - close`` of down
    bars.  With no down bar in the frame the loss is NULL and so is the RSI; a
    frame with only down bars gives 0.
    """
    w = last_rows(n)
    o, c = F.col(open_), F.col(close)
    gain = F.sum(F.when(c > o, c - o).otherwise(F.lit(0.0))).over(w)
    loss = F.sum(F.when(o > c, o - c)).over(w)
    return F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(gain, loss))


def rolling_high(c: str = "high", n: int = 24) -> Column:
    return F.max(c).over(last_rows(n))


def rolling_low(c: str = "low", n: int = 24) -> Column:
    return F.min(c).over(last_rows(n))


def with_ema(df: DataFrame, source: str = "close", target: str = "ema_20",
             alpha: float = EMA_ALPHA) -> DataFrame:
    """Append the exponential moving average of ``source`` per ticker.

    The average is recursive (``y = (1 - a) y' + a x``), so no fixed frame is
    exact; it runs as one grouped pandas function per ticker.  A NULL value
    repeats the previous average, and a value that follows ``k - 1`` missing
    rows enters with ``(d y' + a x) / (d + a)``, ``d = (1 - a) ** k`` (the decay
    is accumulated row by row).  A ticker's
    group is one row per trading day, bounded by the calendar span.  When the
    input is already partitioned by ticker and sorted by (ticker, date), as
    after the other indicator windows, the grouping adds no exchange.
    """
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(target, T.DoubleType())])

    def ema_group(pdf):
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        pdf[target] = pdf[source].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pdf

    return df.groupBy("ticker").applyInPandas(ema_group, schema=out_schema)


#: Typical prices closer than this part of their size count as equal.
NEARLY = 1e-9


def textbook_indicators(bars: DataFrame, n: int = 14) -> DataFrame:
    """Balance of power, Williams %R, CCI, on-balance volume, money flow and true range of each bar.

    Windows hold ``n`` bars up to the current one; where bars are missing or a divisor is zero, the
    value is NULL.  The true range starts as the mean of the first ``n`` ranges and then moves by
    ``1 / n`` towards each new one.
    """
    w, frame = by_ticker(), last_rows(n)
    place, high, low = F.row_number().over(w), F.max("high").over(frame), F.min("low").over(frame)
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3
    base = bars.select(
        "date", "ticker", "open", "high", "low", "close", F.coalesce("volume", F.lit(0)).alias("volume"), typical.alias("t"),
        F.lag("close").over(w).alias("before"), F.lag(typical).over(w).alias("t_before"), place.alias("place"),
        ratio(F.col("close") - F.col("open"), F.col("high") - F.col("low")).alias("bop"),
        F.when(place >= n, ratio(F.lit(-100.0) * (high - F.col("close")), high - low)).alias("willr"),
    )
    moved = F.abs(F.col("t") - F.col("t_before")) > NEARLY * F.greatest("t", "t_before")
    flow = F.col("t") * F.col("volume")
    signed = F.when(F.col("before").isNull() | (F.col("close") > F.col("before")), F.col("volume")).when(F.col("close") < F.col("before"), -F.col("volume")).otherwise(F.lit(0))
    spread = F.greatest("high", "before") - F.least("low", "before")
    base = base.select(
        "date", "ticker", "place", "t", "bop", "willr", signed.alias("signed"), F.when(F.col("before").isNotNull(), spread).alias("spread"),
        F.when(moved & (F.col("t") > F.col("t_before")), flow).otherwise(F.lit(0.0)).alias("up"),
        F.when(moved & (F.col("t") < F.col("t_before")), flow).otherwise(F.lit(0.0)).alias("down"),
    )
    mean, held = F.avg("t").over(frame), F.collect_list("t").over(frame)
    up, down = F.sum("up").over(frame), F.sum("down").over(frame)
    level = F.max("t").over(frame) - F.min("t").over(frame) <= NEARLY * F.max("t").over(frame)
    windows = base.select(
        "date", "ticker", "place", "t", "bop", "willr", F.sum("signed").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("obv"),
        F.when(F.col("place") > n, ratio(F.lit(100.0) * up, up + down)).alias("mfi"),
        F.when((F.col("place") >= n) & ~level, mean).alias("mean"), held.alias("held"),
        F.when(F.col("place") == n + 1, F.avg("spread").over(frame)).when(F.col("place") > n + 1, F.col("spread")).alias("spread"),
    )
    deviation = F.aggregate("held", F.lit(0.0), lambda total, t: total + F.abs(t - F.col("mean"))) / n
    cci = ratio(F.col("t") - F.col("mean"), F.lit(0.015) * deviation).alias("cci")
    ranged = windows.select("date", "ticker", "bop", "willr", cci, "obv", "mfi", "spread")
    return with_ema(ranged, "spread", "atr", 1.0 / n).drop("spread")
