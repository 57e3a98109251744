"""The company dimension from fetched company-list pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.scalar import (
    normalized_name,
    blank_to_null,
    clean_ticker,
    headquarters_region,
    leading_year,
)
from marketframe.schemas import COMPANY_COLUMNS
from marketframe.sources.html import cell_texts, decode_cells_udf, has_table, table_rows_html

# Header names are normalised (lower case, spaces to '_') and matched by
# substring, first match winning; each maps to one raw company field.
HEADER_FIELDS = {
    "symbol": "symbol",
    "security": "company",
    "gics_sector": "sector",
    "location": "location",
    "date_added": "date_added",
    "founded": "founded",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case with spaces turned into underscores."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def normalize_name(c: Column) -> Column:
    """Lower case with spaces turned into underscores."""
    return F.regexp_replace(F.lower(c), " ", "_")


def latest_pages_with_table(pages: DataFrame) -> DataFrame:
    """For each url its latest fetch whose html has a table (ties: larger page id)."""
    usable = pages.where(has_table(F.col("html")))
    latest = usable.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("best")
    ).select(F.col("best.page_id").alias("page_id"))
    return usable.join(latest, "page_id", "left_semi")


def raw_company_rows(pages: DataFrame) -> DataFrame:
    """Company rows of the given pages, fields picked by header name.

    Returns ``page_id, fetched_at, row_index, n_cells, n_header`` and the raw
    text fields ``symbol, company, sector, location, date_added, founded``.
    Rows whose cell count differs from the header's are kept here (for the
    audit) and dropped by ``company_rows``.
    """
    decode = decode_cells_udf()
    tables = table_rows_html(pages, keep=("fetched_at",))
    with_header = tables.select(
        "page_id",
        "fetched_at",
        decode(cell_texts(F.try_element_at("rows", F.lit(1)))).alias("header"),
        "rows",
    )
    rows = with_header.select(
        "page_id",
        "fetched_at",
        F.transform("header", normalize_name).alias("header"),
        F.posexplode("rows").alias("row_index", "row_html"),
    ).where(F.col("row_index") > 0)
    cells = rows.select(
        "page_id",
        "fetched_at",
        F.col("row_index").cast("int").alias("row_index"),
        "header",
        decode(cell_texts(F.col("row_html"))).alias("cells"),
    )

    def field(pattern: str) -> Column:
        flags = F.transform("header", lambda h: h.contains(pattern))
        pos = F.array_position(flags, F.lit(True))
        return blank_to_null(F.try_element_at("cells", pos.cast("int")))

    return cells.select(
        "page_id",
        "fetched_at",
        "row_index",
        F.size("cells").alias("n_cells"),
        F.size("header").alias("n_header"),
        *[field(p).alias(name) for p, name in HEADER_FIELDS.items()],
    )


def company_rows(raw: DataFrame) -> DataFrame:
    """Typed company rows (before choosing one row per ticker)."""
    return raw.where(F.col("n_cells") == F.col("n_header")).select(
        "page_id",
        "fetched_at",
        "row_index",
        clean_ticker("symbol").alias("ticker"),
        "company",
        "sector",
        headquarters_region("location").alias("location"),
        leading_year("founded").alias("founded_year"),
        "date_added",
        F.col("founded").alias("founded_text"),
    ).where(F.col("ticker").isNotNull())


def one_row_per_ticker(rows: DataFrame) -> DataFrame:
    """A ticker on several pages keeps the latest fetch, ties to the smaller page id."""
    w = Window.partitionBy("ticker").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").asc(), F.col("row_index").asc()
    )
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*COMPANY_COLUMNS)
    )


def company_dimension(pages: DataFrame) -> DataFrame:
    """Six-column company table keyed by ticker from fetched list pages."""
    return companies_from_raw(raw_company_rows(latest_pages_with_table(pages)))


def companies_from_raw(raw: DataFrame) -> DataFrame:
    return one_row_per_ticker(company_rows(raw))


def quarantine_from_raw(raw: DataFrame) -> DataFrame:
    """Company rows whose Founded text has no leading four-digit year."""
    return company_rows(raw).where(F.col("founded_year").isNull()).select(
        "page_id", "row_index", "ticker", F.col("founded_text").alias("founded")
    )


def founded_quarantine(pages: DataFrame) -> DataFrame:
    return quarantine_from_raw(raw_company_rows(latest_pages_with_table(pages)))
