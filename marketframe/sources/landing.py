"""Read the landing area with declared schemas.

Each landed table is read by name with its declared schema, so a file that
drifts in column order or type fails loudly instead of binding by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas

LANDED = {
    "bar_downloads": schemas.BAR_DOWNLOADS,
    "download_requests": schemas.DOWNLOAD_REQUESTS,
    "quote_frames": schemas.QUOTE_FRAMES,
    "listing_pages": schemas.LISTING_PAGES,
    "watchlists": schemas.WATCHLISTS,
}


def landed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``bar_downloads``, ``listing_pages``, ...)."""
    return spark.read.schema(LANDED[name]).parquet(landed_path(data_dir, name))


def bar_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "bar_downloads")


def download_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "download_requests")


def quote_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "quote_frames")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "listing_pages")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "watchlists")


def fingerprint(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Changes when a file of the named tables is added, removed or rewritten.

    Only the file listing is read, so results derived from the tables can be kept
    under this name and are found again exactly as long as they hold.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load([landed_path(data_dir, name) for name in names])
        .select(F.xxhash64("path", "modificationTime", "length").alias("h"))
    )
    row = files.agg(F.count("h").alias("n"), F.bit_xor("h").alias("h")).collect()[0]
    return f"{row['n']}-{(row['h'] or 0) & (2**64 - 1):016x}"


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_landed_folders(spark: SparkSession, data_dirs: Sequence[str], name: str) -> DataFrame:
    """One landed table over several landing folders (for example one per daily run).

    A multi-path read lets Spark plan the files of every folder as one scan.
    """
    return spark.read.schema(LANDED[name]).parquet(*[landed_path(d, name) for d in data_dirs])
