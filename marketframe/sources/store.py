"""Versioned Parquet tables with a commit log.

A table is a folder of immutable versions plus an append-only commit log.
Writing a table writes a brand-new version folder first and appends its commit
record only after Spark has committed every file, so readers never see a
half-written table and a job that dies mid-write leaves the previous version
current.  Switching versions is just appending a record, which also makes a
replace of a table that is being read safe (Parquet cannot be overwritten in
place while it is an input).

A table with a ``date`` column can be kept by year.  Its commit record then names
one folder per year, and a merge writes only the years that the batch touches: the
other years stay in the folders of earlier versions.  Nothing here removes old
versions, as later commits may still name their folders.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from dataclasses import dataclass
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.session import warehouse_root

log = logging.getLogger("marketframe")

COMMIT_LOG = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("schema", T.StringType()),
        T.StructField("years", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Folder column of tables kept by year; it is not part of the rows that are read back.
YEAR = "stored_year"


class KeyViolation(ValueError):
    """A batch holds a NULL key or the same key twice."""


def year_of(date: str) -> Column:
    """The year of a date column as text, ``none`` for NULL."""
    return F.coalesce(F.year(date).cast("string"), F.lit("none"))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that are NULL or occur more than once, with their counts."""
    null_key = None
    for k in key:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | null_key)
    )


def assert_unique_key(df: DataFrame, key: Sequence[str], what: str = "table") -> None:
    """Raise ``KeyViolation`` when ``df`` has a NULL or repeated key."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(str(tuple(r[k] for k in key)) for r in bad)
        raise KeyViolation(f"{what}: NULL or repeated key {tuple(key)}: {sample}")


@dataclass(frozen=True)
class TableVersion:
    name: str
    version: str
    path: str
    key: tuple[str, ...]
    n_rows: int
    schema: str | None = None
    years: dict[str, str] | None = None


class TableStore:
    """Stored tables below one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = warehouse_root(spark, root)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/_commits"

    def current(self, name: str) -> TableVersion | None:
        try:
            commits = self.spark.read.schema(COMMIT_LOG).json(self._log_dir(name))
            last = commits.orderBy(F.col("version").desc()).limit(1).collect()
        except AnalysisException:
            return None
        if not last:
            return None
        row = last[0]
        key = tuple(k for k in (row["key"] or "").split(",") if k)
        return TableVersion(name, row["version"], row["path"], key, row["n_rows"], row["schema"], row["years"])

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        cur = self.current(name)
        if cur is None:
            raise FileNotFoundError(f"no stored table named {name!r} in {self.root}")
        return self.read_version(cur)

    def read_version(self, version: TableVersion, years: Sequence[str] | None = None) -> DataFrame:
        """The rows of one version; ``years`` limits a table kept by year to those years."""
        if version.years is None:
            return self.spark.read.parquet(version.path)
        schema = T.StructType.fromJson(json.loads(version.schema))
        paths = [path for year, path in sorted(version.years.items()) if years is None or year in years]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] | None = None,
        check_key: bool = True,
    ) -> TableVersion:
        """Write ``df`` as the new current version of table ``name``.

        ``df`` is computed once.  With a key, the written rows are checked, and the
        version never becomes current when a key is NULL or repeated.
        """
        key = tuple(key or ())
        path = self.new_version_path(name)
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        if key and check_key:
            assert_unique_key(written, key, name)
        version = self.commit(name, path, key, written.count())
        log.info("stored %s version %s: %d rows", name, version.version, version.n_rows)
        return version

    def write_by_year(self, name: str, df: DataFrame, key: Sequence[str], check_key: bool = True) -> TableVersion:
        """Like ``write``, for a table with a ``date`` column that is kept by year."""
        return self._write_years(name, df, key, {}, check_key)

    def merge_by_year(
        self, name: str, batch: DataFrame, key: Sequence[str], merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> TableVersion:
        """Replace the years that ``batch`` touches by ``merge(their stored rows, batch)``.

        ``batch`` is read several times, so pass one that is stored or checkpointed.
        A table that does not exist yet starts empty.
        """
        current = self.current(name)
        touched = [row[0] for row in batch.select(year_of("date")).distinct().collect()]
        if current is None:
            stored, kept = self.spark.createDataFrame([], batch.schema), {}
        else:
            stored = self.read_version(current, touched)
            kept = {year: path for year, path in current.years.items() if year not in touched}
        return self._write_years(name, merge(stored, batch), key, kept, check_key=False)

    def replace_years(self, name: str, years: Sequence[str], rows: DataFrame, key: Sequence[str]) -> TableVersion:
        """Make ``rows`` all that the table holds of ``years``; the files of other years stay as they are."""
        kept = {year: path for year, path in self.current(name).years.items() if year not in years}
        return self._write_years(name, rows, key, kept, check_key=False)

    def _write_years(self, name: str, df: DataFrame, key: Sequence[str], kept: dict[str, str],
                     check_key: bool) -> TableVersion:
        path = self.new_version_path(name)
        # Rebalancing gives each year files of a fitting size and splits large years over several tasks.
        # Sorted files let a reader skip the parts that cannot hold a wanted ticker.
        by_year = df.withColumn(YEAR, year_of("date")).hint("rebalance", YEAR).sortWithinPartitions(YEAR, *reversed(key))
        by_year.write.mode("errorifexists").partitionBy(YEAR).parquet(path)
        layout = T.StructType([*df.schema.fields, T.StructField(YEAR, T.StringType())])
        written = self.spark.read.schema(layout).parquet(path)
        if check_key:
            assert_unique_key(written, key, name)
        new = {row[0]: f"{path}/{YEAR}={row[0]}" for row in written.select(YEAR).distinct().collect()}
        version = TableVersion(name, path.rsplit("/v-", 1)[-1], path, tuple(key), 0, df.schema.json(), {**kept, **new})
        n_rows = self.read_version(version).count()
        log.info("stored %s version %s: %d rows, %d years rewritten", name, version.version, n_rows, len(new))
        return self.commit(name, path, key, n_rows, version.schema, version.years)

    def new_version_path(self, name: str) -> str:
        """A fresh folder for the next version of ``name`` (nothing is written yet)."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return f"{self.table_dir(name)}/v-{version}"

    def commit(self, name: str, path: str, key: Sequence[str] = (), n_rows: int = 0,
               schema: str | None = None, years: dict[str, str] | None = None) -> TableVersion:
        """Make the fully written folder ``path`` the current version of ``name``."""
        version = path.rsplit("/v-", 1)[-1]
        record = self.spark.createDataFrame(
            [(version, path, ",".join(key), n_rows, schema, years)],
            "version string, path string, key string, n_rows long, schema string, years map<string,string>",
        ).withColumn("committed_at", F.current_timestamp())
        record.coalesce(1).write.mode("append").json(self._log_dir(name))
        return TableVersion(name, version, path, tuple(key), n_rows, schema, years)
