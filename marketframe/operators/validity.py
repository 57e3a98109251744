"""Look up the version of a row that was valid at a point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(points: DataFrame, versions: DataFrame, key: str, at: str, prefer: Sequence[str] = ()) -> DataFrame:
    """Add to each of ``points (key, at)`` the columns of the version valid then; NULL if there is none.

    A version holds from ``valid_from`` up to, but not at, ``valid_to`` (NULL: still valid).  Of
    several that hold, the one that began last counts, ties to the first by ``prefer``.  Points
    must be distinct.  Both sides meet by key and calendar month, so a long history of one key
    neither multiplies its points nor gathers in one task.
    """
    month = F.trunc(F.col(at).cast("date"), "month")
    last = points.agg(F.max(month)).first()[0]
    until = F.least(F.coalesce(F.trunc(F.col("valid_to").cast("date"), "month"), F.lit(last)), F.lit(last))
    start = F.trunc(F.col("valid_from").cast("date"), "month")
    months = F.when(start <= until, F.sequence(start, until, F.expr("interval 1 month")))
    spread = versions.withColumn("_month", F.explode(months)).alias("v")
    dated = points.withColumn("_month", month).alias("p")
    holds = (F.col("v.valid_from") <= F.col(f"p.{at}")) & (F.col("v.valid_to").isNull() | (F.col("v.valid_to") > F.col(f"p.{at}")))
    met = dated.join(spread, (F.col(f"p.{key}") == F.col(f"v.{key}")) & (F.col("p._month") == F.col("v._month")) & holds, "left")
    added = [c for c in versions.columns if c not in points.columns]
    order = Window.partitionBy(F.col(f"p.{key}"), F.col(f"p.{at}")).orderBy(F.col("v.valid_from").desc(), *[F.col(f"v.{c}") for c in prefer])
    chosen = met.withColumn("_nth", F.row_number().over(order)).where("_nth = 1")
    return chosen.select(*[F.col(f"p.{c}").alias(c) for c in points.columns], *[F.col(f"v.{c}").alias(c) for c in added])
