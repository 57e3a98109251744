"""How bars and companies changed over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.operators import companies as company_ops
from marketframe.operators import splits
from marketframe.operators.indicators import textbook_indicators
from marketframe.operators.validity import as_of
from marketframe.schemas import COMPANY_COLUMNS, PRICE_COLUMNS, PRICE_KEY
from marketframe.session import checkpoint_root, warehouse_for
from marketframe.sources import landing
from marketframe.sources.html import has_table
from marketframe.sources.store import TableStore


def _differs(columns: Sequence[str], over) -> Column:
    """Whether any column differs from the previous row's (NULL equals NULL)."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(over))
    return ~same


def revisions(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per value that a bar has had, with the time from and to which it held.

    Downloads of a bar are put in the order of their requests; neighbours with equal
    values form one version.  Filtering ``valid_from <= t`` and ``valid_to`` NULL or
    after ``t`` gives the prices table as it stood at ``t``.
    """
    values = bar_ops.VALUE_FIELDS
    vintages = (
        bar_ops.downloads_with_vintage(bars, requests)
        .groupBy("date", "ticker", "requested_at")
        .agg(F.max(F.struct("request_id", *values)).alias("last"))
        .select("date", "ticker", "requested_at", *[F.col(f"last.{c}").alias(c) for c in values])
    )
    bar = Window.partitionBy("date", "ticker").orderBy("requested_at")
    first = F.lag("requested_at").over(bar).isNull()
    marked = vintages.withColumn("starts", (first | _differs(values, bar)).cast("int"))
    versions = (
        marked.withColumn("version", F.sum("starts").over(bar))
        .groupBy("date", "ticker", "version")
        .agg(
            *[F.first(c).alias(c) for c in values],
            F.min("requested_at").alias("valid_from"),
            F.count(F.lit(1)).alias("n_downloads"),
        )
    )
    following = Window.partitionBy("date", "ticker").orderBy("valid_from")
    return versions.select(
        *PRICE_COLUMNS, "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "n_downloads"
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each landed bar has had."""
    return revisions(landing.bar_downloads(spark, data_dir), landing.download_requests(spark, data_dir))


def listings(pages: DataFrame) -> DataFrame:
    """One row per unbroken run of fetches of a page that list a company unchanged.

    ``valid_to`` is the first later fetch that no longer lists the company that way,
    NULL while it is listed.  Fetches without a table are skipped and end nothing.
    """
    usable = pages.where(has_table(F.col("html")))
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    fetches = (
        usable.groupBy("url", "fetched_at")
        .agg(F.min("page_id").alias("page_id"))
        .select(
            "url", "page_id",
            F.row_number().over(by_time).alias("fetch"),
            F.lead("fetched_at").over(by_time).alias("next_fetch"),
        )
    )
    chosen = usable.join(fetches.select("page_id"), "page_id", "left_semi")
    on_page = Window.partitionBy("page_id", "ticker").orderBy("row_index")
    rows = (
        company_ops.company_rows(company_ops.raw_company_rows(chosen))
        .withColumn("nth", F.row_number().over(on_page))
        .where(F.col("nth") == 1)
        .join(fetches, "page_id")
    )
    company = Window.partitionBy("url", "ticker").orderBy("fetch")
    values = [c for c in COMPANY_COLUMNS if c != "ticker"]
    gap = ~F.col("fetch").eqNullSafe(F.lag("fetch").over(company) + 1)
    return (
        rows.withColumn("starts", (gap | _differs(values, company)).cast("int"))
        .withColumn("run", F.sum("starts").over(company))
        .groupBy("url", "ticker", "run")
        .agg(
            *[F.first(c).alias(c) for c in values],
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_fetch", "fetch").alias("valid_to"),
        )
        .select("url", *COMPANY_COLUMNS, "valid_from", "valid_to")
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each company joined, left or changed on a company list."""
    return listings(landing.listing_pages(spark, data_dir))


def repaired_prices(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The prices table without bad ticks, all bars of a ticker on its latest scale.

    Side outputs: ``price_scale_steps`` lists the tickers and requests that moved a scale, and
    ``prices_quarantine`` the bars that no download returned soundly.  The table is computed once
    per state of the landed files and kept.
    """
    store = TableStore(spark, warehouse_for(spark, data_dir, warehouse))
    name = f"repaired_prices/{landing.fingerprint(spark, data_dir, ('bar_downloads', 'download_requests'))}"
    if not store.exists(name):
        checkpoint_root(spark)
        bars = bar_ops.downloads_with_vintage(landing.bar_downloads(spark, data_dir), landing.download_requests(spark, data_dir))
        bars = bars.dropDuplicates(["date", "ticker", "request_id"]).checkpoint()
        sound = bars.where(splits.is_sound())
        steps = splits.scale_steps(sound).checkpoint()
        store.write("price_scale_steps", steps)
        bad = bars.groupBy(*PRICE_KEY).agg(F.count(F.lit(1)).alias("n_downloads"), F.bool_or(splits.is_sound()).alias("sound"))
        store.write("prices_quarantine", bad.where(~F.col("sound")).drop("sound"))
        store.write(name, splits.repaired(sound, steps), key=PRICE_KEY, check_key=False)
    return store.read(name)


def monthly_growth(closes: DataFrame) -> DataFrame:
    """``ticker, month, growth``: last close of each month over that of the calendar month before."""
    month = F.trunc("date", "month").alias("month")
    last = closes.where("close is not null").groupBy("ticker", month).agg(F.max_by("close", "date").alias("close"))
    by_month = Window.partitionBy("ticker").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    grown = last.select("ticker", "month", follows.alias("follows"), F.try_divide("close", F.lag("close").over(by_month)).alias("growth"))
    return grown.where("follows").drop("follows")


def sector_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly growth of the stocks that each sector held when the month began."""
    start = F.to_timestamp(F.concat(F.col("month").cast("string"), F.lit("T00:00:00Z")))
    points = monthly_growth(repaired_prices(spark, data_dir)).withColumn("at", start)
    versions = company_history(spark, data_dir).select("ticker", "sector", "url", "valid_from", "valid_to")
    listed = as_of(points, versions, "ticker", "at", prefer=["url"]).where("valid_from is not null")
    return listed.groupBy("month", "sector").agg(F.count(F.lit(1)).alias("n_tickers"), F.avg("growth").alias("growth"))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook indicators of every repaired bar."""
    return textbook_indicators(repaired_prices(spark, data_dir))
