"""Grouped summaries: value counts, top-k, histograms, profiles, yearly means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 10


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``attribute, value, n`` for every non-NULL value of each column (exact text)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans a per-partition top-k and a merge of at
    most k rows per partition, so no task sees the whole input.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def _edge(i: Column | int, m: Column, mx: Column, bins: int) -> Column:
    """Edge ``i`` of ``bins`` equal-width bins over [m, mx], right-closed bins.

    Edges are ``m + i * ((mx - m) / bins)`` with the last edge exactly ``mx``
    and the first lowered by a thousandth of the range, so ``m`` falls in
    bin 1.  A constant series is widened to ``m -/+ 0.1% |m|`` (0.001 at 0)
    and split evenly without lowering.
    """
    i = F.lit(i) if isinstance(i, int) else i
    i_d = i.cast("double")
    width = F.when(m == 0, F.lit(0.001)).otherwise(F.abs(m) * F.lit(0.001))
    lo_c, hi_c = m - width, mx + width
    const_edge = F.when(i == bins, hi_c).otherwise(i_d * ((hi_c - lo_c) / F.lit(float(bins))) + lo_c)
    span = mx - m
    edge = (
        F.when(i == 0, m - span * F.lit(0.001))
        .when(i == bins, mx)
        .otherwise(i_d * (span / F.lit(float(bins))) + m)
    )
    return F.when(m == mx, const_edge).otherwise(edge)


def histogram(values: DataFrame, value: str = "value", series: Sequence[str] = (), bins: int = BINS) -> DataFrame:
    """Counts in ``bins`` equal-width, right-closed bins per series; empty bins kept.

    Returns ``series..., bin, lower, upper, n``.  A value's bin is found by
    comparing it with the actual edges, so a value equal to an edge lands in
    the bin that edge closes.
    """
    series = list(series)
    v = values.where(F.col(value).isNotNull()).select(*series, F.col(value).cast("double").alias("x"))
    stats = v.groupBy(*series).agg(F.min("x").alias("m"), F.max("x").alias("mx"))
    m, mx = F.col("m"), F.col("mx")
    located = v.join(F.broadcast(stats), series) if series else v.crossJoin(F.broadcast(stats))
    above = sum((F.col("x") > _edge(i, m, mx, bins)).cast("int") for i in range(1, bins))
    counts = located.groupBy(*series, (F.lit(1) + above).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*series, "m", "mx", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, [*series, "bin"], "left")
    return full.select(
        *series,
        F.col("bin").cast("int").alias("bin"),
        _edge(F.col("bin") - 1, m, mx, bins).alias("lower"),
        _edge(F.col("bin"), m, mx, bins).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, data_type, non_null, rows`` from one aggregate."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"__nn_{i}").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(entries), F.col("__rows").alias("rows"))


def yearly_average(df: DataFrame, by: str, sectors: Sequence[str] | None = None,
                   tickers: Sequence[str] | None = None) -> DataFrame:
    """Mean close per (year, ``by``), optionally restricted to sectors and tickers."""
    if sectors is not None:
        df = df.where(F.col("sector").isin(*sectors))
    if tickers is not None:
        df = df.where(F.col("ticker").isin(*tickers))
    return df.groupBy(F.year("date").alias("year"), F.col(by)).agg(F.avg("close").alias("avg_price"))
