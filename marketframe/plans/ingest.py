"""Ingest jobs: landed downloads and company pages to keyed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import bars as bar_ops
from marketframe.operators import companies as company_ops
from marketframe.operators.upsert import merge_by_key, merge_counts
from marketframe.session import checkpoint_root, warehouse_for
from marketframe.sources import csv_files, landing
from marketframe.sources.html import first_table_rows, row_audit
from marketframe.sources.store import TableStore, assert_unique_key

log = logging.getLogger("marketframe")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prices table as a lazy plan (no write): newest vintage per (date, ticker)."""
    return bar_ops.land_prices(
        landing.bar_downloads(spark, data_dir), landing.download_requests(spark, data_dir)
    )


def land_price_downloads(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land every download into the keyed prices table and return the stored rows."""
    warehouse = warehouse_for(spark, data_dir, warehouse)
    store = TableStore(spark, warehouse)
    landed = bar_ops.land_vintages(landing.bar_downloads(spark, data_dir), landing.download_requests(spark, data_dir))
    stored = store.write_by_year("prices", landed, key=schemas.PRICE_KEY)
    log.info("prices table: %d rows", stored.n_rows)
    return store.read_version(stored).select(*schemas.PRICE_COLUMNS)


def first_run_id(bars: DataFrame, requests: DataFrame) -> int | None:
    """The smallest run id whose requests returned at least one usable bar."""
    usable = bar_ops.clean_values(bars, keep=("request_id",)).select("request_id")
    return requests.join(usable, "request_id", "left_semi").agg(F.min("run_id")).collect()[0][0]


def create_prices_table(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None = None,
    warehouse: str | None = None,
    table: str = "prices_first_load",
) -> DataFrame:
    """First load: the keyed prices table from one run's downloads.

    The batch is checked before anything is written; a NULL or repeated
    (date, ticker) raises ``KeyViolation`` and leaves no table behind.  Without a
    run id, the first run that returned any bar is loaded.
    """
    warehouse = warehouse_for(spark, data_dir, warehouse)
    bars = landing.bar_downloads(spark, data_dir)
    requests = landing.download_requests(spark, data_dir)
    if run_id is None:
        run_id = first_run_id(bars, requests)
    checkpoint_root(spark)
    batch = bar_ops.run_batch(bars, requests, run_id).checkpoint()
    assert_unique_key(batch, schemas.PRICE_KEY, table)
    stored = TableStore(spark, warehouse).write(table, batch, key=schemas.PRICE_KEY, check_key=False)
    return spark.read.parquet(stored.path)


def upsert_table(
    spark: SparkSession,
    stored: DataFrame,
    batch: DataFrame,
    key: tuple[str, ...],
    table: str,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``stored`` by key and store the result as a new version.

    The batch is computed once.  One with a NULL or repeated key is rejected before
    anything is written.
    """
    checkpoint_root(spark)
    batch = batch.checkpoint()
    assert_unique_key(batch, key, f"{table} batch")
    inserted, replaced = merge_counts(stored, batch, key)
    merged = merge_by_key(stored, batch, key)
    version = TableStore(spark, warehouse).write(table, merged, key=key, check_key=False)
    log.info("%s upsert: %d inserted, %d replaced, %d rows", table, inserted, replaced, version.n_rows)
    return spark.read.parquet(version.path)


def company_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension as a lazy plan (no write)."""
    return company_ops.company_dimension(landing.listing_pages(spark, data_dir))


def company_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """Parse the latest company-list pages into the stored company table.

    Side outputs: rows whose Founded has no leading year (quarantine, kept
    with a NULL year), rows whose cell count differs from the header (audit),
    and a UTF-8 CSV of the table, plus a dated snapshot when asked.
    """
    warehouse = warehouse_for(spark, data_dir, warehouse)
    pages = landing.listing_pages(spark, data_dir)
    store = TableStore(spark, warehouse)
    # The pages are parsed once for the table and both side reports.
    latest = company_ops.latest_pages_with_table(pages).persist()
    raw = company_ops.raw_company_rows(latest).persist()
    stored = store.write("companies", company_ops.companies_from_raw(raw), key=schemas.COMPANY_KEY)
    store.write("companies_founded_quarantine", company_ops.quarantine_from_raw(raw))
    store.write("companies_row_audit", row_audit(latest))
    raw.unpersist()
    latest.unpersist()
    result = spark.read.parquet(stored.path)
    csv_files.write_companies_csv(result, f"{store.table_dir('companies_csv')}/companies.csv")
    if snapshot_date:
        csv_files.write_companies_csv(
            result.withColumn("snapshot_date", F.lit(snapshot_date)),
            f"{store.table_dir('companies_csv')}/snapshots",
            partition_by=("snapshot_date",),
        )
    return result


def html_first_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first table of every fetched page, header row included."""
    return first_table_rows(landing.listing_pages(spark, data_dir))


def html_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows of every fetched page whose cell count differs from the header."""
    return row_audit(landing.listing_pages(spark, data_dir))
