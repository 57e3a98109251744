"""Comparing distributions whose distinct values are too many for one task.

Counts per value are range-partitioned by value; each part is summed on its own and shifted
by what lies before it, so only one row per part meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import checkpoint_root


def running_sums(rows: DataFrame, group: Sequence[str], value: str, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` by their sums over the group's rows up to and including each ``value``.

    ``rows`` holds each value once per group.
    """
    checkpoint_root(rows.sparkSession)
    # Checkpointed, since sampled range bounds may differ when a part is computed again.
    parts = rows.repartitionByRange(*group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(*group, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    shifts = totals.select(*group, "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    upto = Window.partitionBy(*group, "_part").orderBy(value)
    summed = parts.withColumns({c: F.sum(c).over(upto) for c in columns}).join(shifts, [*group, "_part"])
    return summed.select(*group, value, *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in columns])


def largest_gap(values: DataFrame, group: str) -> DataFrame:
    """Greatest distance between two distribution functions: ``group, n_a, n_b, distance``.

    ``values`` holds ``group``, ``value`` and ``side`` (``a`` or ``b``); the distance is NULL if a side
    has no values (the two-sample Kolmogorov-Smirnov statistic).
    """
    counts = [F.count_if(F.col("side") == s).alias(s) for s in ("a", "b")]
    upto = running_sums(values.groupBy(group, "value").agg(*counts), [group], "value", ["a", "b"])
    totals = values.groupBy(group).agg(*[F.count_if(F.col("side") == s).alias(f"n_{s}") for s in ("a", "b")])
    gap = F.abs(F.try_divide("a", "n_a") - F.try_divide("b", "n_b"))
    return upto.join(totals, group).groupBy(group).agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"), F.max(gap).alias("distance"))


def area_under_curve(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Share of pairs of a true and a false row in which the true one scores higher: ``*group, auc``.

    ``scored`` holds ``probability`` and the boolean ``truth``.  Equal scores count half; without
    pairs the area is NULL.
    """
    counts = scored.groupBy(*group, "probability").agg(F.count_if("truth").alias("pos"), F.count_if(~F.col("truth")).alias("neg"))
    below = running_sums(counts.drop("pos"), group, "probability", ["neg"]).withColumnRenamed("neg", "upto")
    # twice the number of pairs won, as a whole number
    won = F.sum(F.col("pos").cast("decimal(19,0)") * (2 * F.col("upto") - F.col("neg")))
    pairs = 2.0 * F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return counts.join(below, [*group, "probability"]).groupBy(*group).agg(F.try_divide(won.cast("double"), pairs).alias("auc"))
