"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.session import checkpoint_root, discard

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Folders of the steps that ``steps_removed`` removes at its end.
_steps: list[list[str]] = []


def step_folder(spark: SparkSession) -> str:
    """A new folder for an intermediate table, shared by all machines."""
    return f"{checkpoint_root(spark)}/steps/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors and tells Spark the true size of the
    table, from which it chooses its joins.
    """
    spark = df.sparkSession
    path = step_folder(spark)
    df.write.parquet(path)
    if _steps:
        _steps[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def steps_removed(spark: SparkSession) -> Iterator[None]:
    """Remove what ``stored`` writes inside, once the block ends; nothing lazy may read it afterwards."""
    _steps.append([])
    try:
        yield
    finally:
        for path in _steps.pop():
            discard(spark, path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def numbered(df: DataFrame, within: list[str], order: list[str], name: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each group from 0 without a gap, however large the group.

    A group is split into hash buckets that are numbered on their own; only the
    bucket counts of a group meet in one place.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")
    split = df.withColumn("_bucket", bucket)
    counts = split.groupBy(*within, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*within, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*within, "_bucket").orderBy(*order))
    return (
        split.withColumn("_place", place)
        .join(offsets, [*within, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_before")
    )


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = batch.column(column).nbytes
        step = max(1, batch.num_rows * most_bytes // max(size, 1))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
