"""Bars on one scale: bad ticks left out, and splits carried back to bars fetched before them.

A download after a split returns the whole history on the new scale, but bars that were only
fetched earlier keep the old one.  How far a request moved a ticker's scale shows in the bars
that it returned again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.scalar import is_finite
from marketframe.operators.bars import PRICE_FIELDS, VALUE_FIELDS
from marketframe.schemas import PRICE_COLUMNS

#: A request moved the scale if the median ratio of old to new closes of this many bars lies outside the range.
LEAST_BARS, SAME_SCALE = 3, (0.9, 1.1)
VINTAGE = ("requested_at", "request_id")


def is_sound():
    """Positive finite prices, with open and close between low and high."""
    sound = F.col("open").between(F.col("low"), F.col("high")) & F.col("close").between(F.col("low"), F.col("high"))
    for c in PRICE_FIELDS:
        sound = sound & is_finite(c) & (F.col(c) > 0)
    return F.coalesce(sound, F.lit(False))


def scale_steps(sound: DataFrame) -> DataFrame:
    """Requests that moved a ticker's scale: ``ticker, requested_at, request_id, step``.

    ``sound`` holds each sound bar once per request.
    """
    earlier = F.lag("close").over(Window.partitionBy("ticker", "date").orderBy(*VINTAGE))
    ratios = sound.select("ticker", *VINTAGE, (F.col("close") / earlier).alias("ratio")).where("ratio is not null")
    steps = ratios.groupBy("ticker", *VINTAGE).agg(F.count(F.lit(1)).alias("n"), F.median("ratio").alias("step"))
    low, high = SAME_SCALE
    return steps.where((F.col("n") >= LEAST_BARS) & ~((F.col("step") > low) & (F.col("step") < high))).drop("n")


def repaired(sound: DataFrame, steps: DataFrame) -> DataFrame:
    """The latest sound vintage of each bar, multiplied by the steps of the ticker's later requests.

    Returns the price columns and ``factor``; volume is divided by it.  A ticker's steps, one per
    split, travel with its bars.
    """
    newest = F.max(F.struct(*VINTAGE, *VALUE_FIELDS)).alias("best")
    latest = sound.groupBy("date", "ticker").agg(newest).select("date", "ticker", "best.*")
    lists = steps.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct(*VINTAGE, "step"))).alias("steps"))
    factor = F.expr(
        "coalesce(aggregate(filter(steps, s -> struct(s.requested_at, s.request_id) > struct(requested_at, request_id)),"
        " 1d, (f, s) -> f * s.step), 1d)"
    )
    scaled = latest.join(lists, "ticker", "left").withColumn("factor", factor)
    values = {c: F.col(c) * F.col("factor") for c in PRICE_FIELDS}
    values["volume"] = F.round(F.col("volume") / F.col("factor")).cast("long")
    return scaled.withColumns(values).select(*PRICE_COLUMNS, "factor")
