"""What stored tables hold: daily summaries that answer for any period, and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.upsert import merge_by_key
from marketframe.plans.ingest import clean_bars
from marketframe.plans.reports import stored_or_computed
from marketframe.schemas import PRICE_COLUMNS
from marketframe.session import checkpoint_root, warehouse_for
from marketframe.sources.store import TableStore

SUMMARIES = "daily_summaries"
#: Sketch sizes: about 1.2 % standard error in numbers of tickers, well below 1 % in ranks.
TICKER_BITS, RANK_SIZE = 13, 800


def daily_summaries(bars: DataFrame) -> DataFrame:
    """One mergeable summary per date: its number of bars and sketches of tickers and volumes.

    ``content`` changes with any value of the day's bars.
    """
    return bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_bars"), F.bit_xor(F.xxhash64(*_marked(PRICE_COLUMNS))).alias("content"),
        F.hll_sketch_agg("ticker", F.lit(TICKER_BITS)).alias("tickers"),
        F.kll_sketch_agg_bigint("volume", F.lit(RANK_SIZE)).alias("volumes"), F.count("volume").alias("n_volumes"),
    )


def _marked(columns: tuple[str, ...]) -> list:
    """Columns for a hash that tells a NULL from its neighbour's value."""
    return [F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in columns]


def refresh_summaries(store: TableStore, bars: DataFrame) -> None:
    """Summarise the dates whose bars differ from what their stored summary saw, and only those."""
    checkpoint_root(store.spark)
    if not store.exists(SUMMARIES):
        store.write_by_year(SUMMARIES, daily_summaries(bars), key=["date"])
        return
    seen = store.read(SUMMARIES).select("date", "n_bars", "content")
    now = bars.groupBy("date").agg(F.count(F.lit(1)).alias("n_bars"), F.bit_xor(F.xxhash64(*_marked(PRICE_COLUMNS))).alias("content"))
    changed = now.join(seen, ["date", "n_bars", "content"], "left_anti").select("date")
    batch = daily_summaries(bars.join(changed, "date", "left_semi")).checkpoint()
    if not batch.isEmpty():
        store.merge_by_year(SUMMARIES, batch, ["date"], lambda stored, new: merge_by_key(stored, new, ["date"]))


def period_report(summaries: DataFrame) -> DataFrame:
    """Bars, estimated tickers and a typical (median) volume of every month and year."""
    periods = F.explode(F.array(F.date_format("date", "yyyy-MM"), F.date_format("date", "yyyy"))).alias("period")
    merged = summaries.select("*", periods).groupBy("period").agg(
        F.sum("n_bars").alias("n_bars"), F.hll_union_agg("tickers").alias("tickers"),
        F.kll_merge_agg_bigint("volumes").alias("volumes"), F.sum("n_volumes").alias("n_volumes"),
    )
    median = F.when(F.col("n_volumes") > 0, F.kll_sketch_get_quantile_bigint("volumes", F.lit(0.5)))
    return merged.select("period", "n_bars", F.hll_sketch_estimate("tickers").cast("double").alias("n_tickers"), median.cast("double").alias("typical_volume"))


def period_overview(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """How many tickers traded, and what volume was typical, in every month and year, from stored daily summaries."""
    store = TableStore(spark, warehouse_for(spark, data_dir, warehouse))
    refresh_summaries(store, clean_bars(spark, data_dir))
    return period_report(store.read(SUMMARIES))


def describe(rows: DataFrame, name: str, n: int = 5) -> DataFrame:
    """One row per column: its place, type, the table's row count and its first ``n`` values as text."""
    order = [c for c in ("ticker", "date") if c in rows.columns]
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(c).cast("string").alias("value"))
        for i, (c, t) in enumerate(rows.dtypes, 1)
    ])
    spark = rows.sparkSession
    columns = spark.createDataFrame([(i, c, t) for i, (c, t) in enumerate(rows.dtypes, 1)], "position int, column_name string, data_type string")
    first = rows.orderBy(*order).limit(n).withColumn("_nth", F.row_number().over(Window.orderBy(*order))).select("_nth", F.inline(cells))
    # a struct keeps NULL values, which a plain list would drop
    values = F.transform(F.array_sort(F.collect_list(F.struct("_nth", "value"))), lambda s: s["value"])
    lists = first.groupBy("position").agg(values.alias("first_values"))
    return columns.join(lists, "position", "left").select(
        F.lit(name).alias("table_name"), "position", "column_name", "data_type", F.lit(rows.count()).alias("n_rows"),
        F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"),
    )


def table_description(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every column of the stored companies, prices and enriched tables, with its type, row count and first values."""
    parts = [describe(stored_or_computed(spark, data_dir, t, warehouse), t) for t in ("companies", "prices", "enriched")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
