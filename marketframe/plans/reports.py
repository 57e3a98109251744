"""Inspection and summary jobs over the prices, company and enriched tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.scalar import leading_year
from marketframe.operators import reports as rep
from marketframe.plans.enrich import enriched_prices, enriched_table
from marketframe.plans.ingest import clean_bars, company_dimension, company_table, land_price_downloads
from marketframe.schemas import PRICE_COLUMNS
from marketframe.session import warehouse_for
from marketframe.sources import csv_files, landing
from marketframe.sources.store import TableStore

log = logging.getLogger("marketframe")

SELECTION_PREFIX = "sel_"


# --- prices ---------------------------------------------------------------

def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest bar date and bar count per ticker, plus an all-bars row (ticker NULL)."""
    bars = clean_bars(spark, data_dir)
    return bars.rollup("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_bars")
    )


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker, flagged when it has a bar on the latest date of the table."""
    per = clean_bars(spark, data_dir).groupBy("ticker").agg(F.max("date").alias("last"))
    latest = per.agg(F.max("last").alias("d")).collect()[0]["d"]
    return per.select("ticker", (F.col("last") == F.lit(latest)).alias("on_latest_date"))


def top_tickers_by_bars(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` tickers with the most clean bars (ties by ticker)."""
    counts = clean_bars(spark, data_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"))
    return rep.top_k(counts, [F.col("n_bars").desc(), F.col("ticker").asc()], k).select("rank", "ticker", "n_bars")


def bars_since(spark: SparkSession, data_dir: str, since: str) -> DataFrame:
    return clean_bars(spark, data_dir).where(F.col("date") >= F.to_date(F.lit(since)))


def ticker_means_since(spark: SparkSession, data_dir: str, since: str = "2024-10-01") -> DataFrame:
    """Mean low, high and close per ticker over bars from ``since`` on."""
    return bars_since(spark, data_dir, since).groupBy("ticker").agg(
        F.avg("low").alias("low"), F.avg("high").alias("high"), F.avg("close").alias("close")
    )


def mean_close_histogram(spark: SparkSession, data_dir: str, since: str = "2024-10-01") -> DataFrame:
    """Ten equal-width bins of the recent mean close per ticker."""
    return rep.histogram(ticker_means_since(spark, data_dir, since), "close")


def bars_since_with_week(spark: SparkSession, data_dir: str, since: str = "2024-10-01") -> DataFrame:
    """Recent clean bars with their ISO 8601 week number."""
    return bars_since(spark, data_dir, since).withColumn("week_number", F.weekofyear("date"))


def approx_tickers_per_date(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers per date (HyperLogLog++, relative error about ``rsd``)."""
    return clean_bars(spark, data_dir).groupBy("date").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("n_tickers")
    )


def sample_export(spark: SparkSession, data_dir: str, n: int = 1000, warehouse: str | None = None,
                  bars: DataFrame | None = None) -> DataFrame:
    """The first ``n`` clean bars by ticker then date, written as one CSV with a header."""
    warehouse = warehouse_for(spark, data_dir, warehouse)
    bars = clean_bars(spark, data_dir) if bars is None else bars
    sample = bars.orderBy("ticker", "date").limit(n)
    folder = TableStore(spark, warehouse).table_dir("sample_csv")
    csv_files.write_csv(sample, f"{folder}/sample.csv", single_file=True)
    return sample


def sample_mode_run(spark: SparkSession, data_dir: str, n: int = 1000, warehouse: str | None = None) -> DataFrame:
    """The sample entry point: extract companies and bars in memory, export a sample, store nothing."""
    warehouse = warehouse_for(spark, data_dir, warehouse)
    companies = company_table(spark, data_dir)
    companies.count()  # the company extract runs (and fails loudly) without being stored
    return sample_export(spark, data_dir, n, warehouse, bars=clean_bars(spark, data_dir))


# --- selections ---------------------------------------------------------------

def smallest_selection(watchlists: DataFrame) -> str | None:
    row = watchlists.where(F.col("list_name").startswith(SELECTION_PREFIX)).agg(
        F.min("list_name").alias("n")
    ).collect()[0]
    return row["n"]


def selection_tickers(watchlists: DataFrame, list_name: str | None) -> DataFrame:
    return watchlists.where(F.col("list_name") == F.lit(list_name)).select("ticker").distinct()


def filter_tickers_from_year(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None,
                             start_year: int = 2015) -> DataFrame:
    """Clean bars of the given tickers from January 1 of ``start_year`` on.

    Without tickers, the smallest selection list of the watchlists is used.
    """
    bars = clean_bars(spark, data_dir)
    if tickers is None:
        wl = landing.watchlists(spark, data_dir)
        chosen = selection_tickers(wl, smallest_selection(wl))
    else:
        chosen = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    since = F.lit(dt.date(start_year, 1, 1))
    return bars.where(F.col("date") >= since).join(chosen, "ticker", "left_semi").select(*PRICE_COLUMNS)


def select_universe(spark: SparkSession, data_dir: str, list_name: str | None = None) -> DataFrame:
    """Bars of a selection; an empty selection means every ticker of the company table."""
    wl = landing.watchlists(spark, data_dir)
    name = list_name if list_name is not None else smallest_selection(wl)
    chosen = selection_tickers(wl, name)
    if chosen.limit(1).count() == 0:
        chosen = company_table(spark, data_dir).select("ticker").distinct()
    return clean_bars(spark, data_dir).join(chosen, "ticker", "left_semi").select(*PRICE_COLUMNS)


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers named by a selection list that have no clean bars."""
    wl = landing.watchlists(spark, data_dir)
    wanted = wl.where(F.col("list_name").startswith(SELECTION_PREFIX)).select("list_name", "ticker").distinct()
    have = clean_bars(spark, data_dir).select("ticker").distinct()
    return wanted.join(have, "ticker", "left_anti").select("list_name", "ticker")


def failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested (run, ticker) pairs none of whose requests returned any bar row.

    The request ids that returned rows are a partial aggregate over the
    download table (tiny after map-side combine), then joined to requests.
    """
    requests = landing.download_requests(spark, data_dir)
    returned = landing.bar_downloads(spark, data_dir).select("request_id").distinct().withColumn("got", F.lit(1))
    flagged = requests.join(returned, "request_id", "left")
    per = flagged.groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("requests"), F.max("got").alias("got")
    )
    return per.where(F.col("got").isNull()).select("run_id", "ticker", "requests")


# --- companies -------------------------------------------------------------------

def companies_founded_since(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    return company_table(spark, data_dir).where(F.col("founded_year") >= F.lit(year))


def company_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.value_counts(company_table(spark, data_dir), ["sector", "location"])


def top_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    counts = company_value_counts(spark, data_dir).where(F.col("attribute") == "location")
    return rep.top_k(counts, [F.col("n").desc(), F.col("value").asc()], k).select(
        "rank", F.col("value").alias("location"), "n"
    )


def company_year_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of founding year and of the year added to the list."""
    companies = company_table(spark, data_dir)
    founded = companies.select(F.lit("founded").alias("series"), F.col("founded_year").cast("double").alias("value"))
    added = companies.select(F.lit("added").alias("series"), leading_year("date_added").cast("double").alias("value"))
    return rep.histogram(founded.unionByName(added), "value", ["series"])


def preview_companies(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return company_table(spark, data_dir).orderBy("ticker").limit(n)


PREVIEWS = {"companies": ("companies", company_table), "prices": ("prices", clean_bars),
            "enriched": ("enriched_prices", enriched_table)}


def stored_or_computed(spark: SparkSession, data_dir: str, table: str, warehouse: str | None = None) -> DataFrame:
    """A stored table, or what a job would store under its name if none has yet."""
    if table not in PREVIEWS:
        raise ValueError(f"unknown table {table!r}; expected one of {tuple(PREVIEWS)}")
    name, compute = PREVIEWS[table]
    store = TableStore(spark, warehouse_for(spark, data_dir, warehouse))
    rows = store.read(name) if store.exists(name) else compute(spark, data_dir)
    return rows.select(*PRICE_COLUMNS) if table == "prices" else rows


def preview_table(spark: SparkSession, data_dir: str, table: str = "enriched", n: int = 5,
                  warehouse: str | None = None) -> DataFrame:
    """The first ``n`` rows of a stored table by ticker (and date), changing nothing.

    Prints the table's row count and the name and type of every column.  A table that no job has
    stored yet is computed from the landed files instead.
    """
    rows = stored_or_computed(spark, data_dir, table, warehouse)
    print(f"{table}: {rows.count()} rows; " + ", ".join(f"{c} {t}" for c, t in rows.dtypes))
    return rows.orderBy(*[c for c in ("ticker", "date") if c in rows.columns]).limit(n)


def recent_tickers_by_sector(spark: SparkSession, data_dir: str, since: str = "2024-10-01") -> DataFrame:
    """Recently traded tickers per company sector."""
    recent = ticker_means_since(spark, data_dir, since).select("ticker")
    companies = company_table(spark, data_dir).select("ticker", "sector")
    joined = recent.join(companies, "ticker").where(F.col("sector").isNotNull())
    return joined.groupBy("sector").agg(F.count(F.lit(1)).alias("n"))


# --- profiles and counts ------------------------------------------------------------

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the company and prices tables."""
    return rep.column_profile(company_table(spark, data_dir), "companies").unionByName(
        rep.column_profile(clean_bars(spark, data_dir), "prices")
    )


def table_row_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Row counts of the stored prices, companies and enriched tables after a rebuild."""
    warehouse = warehouse_for(spark, data_dir, warehouse)
    land_price_downloads(spark, data_dir, warehouse)
    company_dimension(spark, data_dir, warehouse)
    enriched_prices(spark, data_dir, warehouse)
    store = TableStore(spark, warehouse)
    rows = [(label, store.current(name).n_rows) for label, name in
            (("prices", "prices"), ("companies", "companies"), ("enriched", "enriched_prices"))]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


# --- enriched ---------------------------------------------------------------------------

def yearly_avg_by_ticker(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None,
                         tickers: Sequence[str] | None = None) -> DataFrame:
    return rep.yearly_average(enriched_table(spark, data_dir), "ticker", sectors, tickers)


def yearly_avg_by_sector(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None,
                         tickers: Sequence[str] | None = None) -> DataFrame:
    return rep.yearly_average(enriched_table(spark, data_dir), "sector", sectors, tickers)
