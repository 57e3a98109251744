"""Cells of the first HTML table of fetched pages.

Tables, rows and cells are cut out with Java regular expressions on the JVM
(one pass over each page).  Closing ``</tr>``/``</td>`` tags may be omitted,
so a row runs to the next row or the end of the table and a cell to the next
cell or the end of its row.  Tags are removed on the JVM too; only decoding
character entities (the full HTML5 list) runs in Python, as one vectorised
pandas function per batch of rows.  Nested tables and spanning cells are out
of scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRST_TABLE = r"(?is)<table\b[^>]*>(.*?)(?:</table\s*>|$)"
ROW = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|</tbody|</thead|</tfoot|$)"
CELL = r"(?is)<t[hd]\b[^>]*>(.*?)(?=<t[hd]\b|</tr\b|$)"
TAG = r"(?s)<[^>]*>"


def has_table(html: Column) -> Column:
    return html.rlike(r"(?i)<table\b")


def decode_cells_udf():
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def decode_cells(cells):
        import html as html_lib

        def clean(text):
            return " ".join(html_lib.unescape(text).split())

        return cells.map(lambda row: [clean(t) for t in row] if row is not None else None)

    return decode_cells


def cell_texts(row_html: Column) -> Column:
    """Raw text of a row's cells, tags removed (entities still encoded)."""
    return F.transform(
        F.regexp_extract_all(row_html, F.lit(CELL), 1),
        lambda c: F.regexp_replace(c, TAG, ""),
    )


def table_rows_html(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``page_id, rows``: the HTML of every row of each page's first table."""
    return pages.where(has_table(F.col("html"))).select(
        "page_id",
        *keep,
        F.regexp_extract_all(F.regexp_extract("html", FIRST_TABLE, 1), F.lit(ROW), 1).alias("rows"),
    )


def first_table_rows(pages: DataFrame) -> DataFrame:
    """One row per ``<tr>`` of each page's first table; row 0 is the header.

    Returns ``page_id, row_index, cells`` where a cell's text has its tags
    removed, entities decoded, white space (including no-break space)
    collapsed to single spaces and trimmed.  Pages without a table give no rows.
    """
    decode = decode_cells_udf()
    rows = table_rows_html(pages).select(
        "page_id", F.posexplode("rows").alias("row_index", "row_html")
    )
    return rows.select(
        "page_id",
        F.col("row_index").cast("int").alias("row_index"),
        decode(cell_texts(F.col("row_html"))).alias("cells"),
    )


def row_audit(pages: DataFrame) -> DataFrame:
    """Non-header rows whose cell count differs from their page's header row.

    Cell counts do not depend on entity decoding, so this stays on the JVM, and
    each page's header count is taken before its rows are exploded (no join).
    """
    rows = table_rows_html(pages).select(
        "page_id",
        F.size(cell_texts(F.try_element_at("rows", F.lit(1)))).alias("n_header"),
        F.posexplode("rows").alias("row_index", "row_html"),
    )
    return rows.where(F.col("row_index") > 0).select(
        "page_id",
        F.col("row_index").cast("int").alias("row_index"),
        F.size(cell_texts(F.col("row_html"))).cast("int").alias("n_cells"),
        F.col("n_header").cast("int").alias("n_header"),
    ).where(F.col("n_cells") != F.col("n_header"))
