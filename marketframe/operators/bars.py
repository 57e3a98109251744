"""From landed downloads to one clean bar per (date, ticker).

Cleaning rules, in order: exact repeated rows count once, NaN becomes NULL, a
bar without any of open/high/low/close is dropped, volume becomes a whole
number.  Choosing between vintages keeps, for each (ticker, date), the bar of
the newest download (latest ``requested_at``, ties to the larger request id).

At scale the raw download table is dominated by re-fetches of the same bars
(one hot benchmark symbol alone can hold a large share of all rows).  The
vintage choice is therefore an aggregate keyed by (ticker, date), not a
per-ticker window: it is spread over all dates of a hot ticker, and its
map-side partial aggregate collapses copies and old vintages before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.scalar import nan_to_null, whole_number
from marketframe.schemas import PRICE_COLUMNS

PRICE_FIELDS = ("open", "high", "low", "close")
VALUE_FIELDS = PRICE_FIELDS + ("volume",)


def clean_values(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """NaN to NULL in prices and volume, volume made whole, all-NULL bars dropped."""
    cols = [F.col(c) for c in keep] + [
        F.col("date"),
        F.col("ticker"),
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        whole_number("volume").alias("volume"),
    ]
    out = df.select(*cols)
    has_price = None
    for c in PRICE_FIELDS:
        cond = F.col(c).isNotNull()
        has_price = cond if has_price is None else (has_price | cond)
    return out.where(has_price)


def downloads_with_vintage(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Cleaned bars with their request's vintage (``requested_at``, ``request_id``).

    Bars whose request id has no request are ignored (inner join).
    """
    req = requests.select("request_id", "requested_at")
    joined = bars.join(req, "request_id", "inner")
    return clean_values(joined, keep=("request_id", "requested_at"))


def latest_vintage(
    candidates: DataFrame,
    order: tuple[str, ...] = ("requested_at", "request_id"),
) -> DataFrame:
    """One row per (date, ticker): the candidate that is largest in ``order``.

    Exact copies share their vintage and values, so they collapse here too.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in VALUE_FIELDS]))
    return (
        candidates.groupBy("date", "ticker")
        .agg(best.alias("best"))
        .select("date", "ticker", *[F.col(f"best.{c}").alias(c) for c in VALUE_FIELDS])
    )


def latest_vintage_rows(
    candidates: DataFrame,
    order: tuple[str, ...] = ("requested_at", "request_id"),
) -> DataFrame:
    """Like ``latest_vintage`` but keeps the winning vintage columns.

    A table stored with its vintages can be merged with a later batch by the
    same rule, so an older vintage that arrives late never replaces a newer one.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in VALUE_FIELDS]))
    return (
        candidates.groupBy("date", "ticker")
        .agg(best.alias("best"))
        .select(
            *[F.col(f"best.{c}").alias(c) for c in order if c not in ("date", "ticker")],
            "date",
            "ticker",
            *[F.col(f"best.{c}").alias(c) for c in VALUE_FIELDS],
        )
    )


def land_prices(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """The keyed prices table: every landed download, the newest vintage winning."""
    return latest_vintage(downloads_with_vintage(bars, requests)).select(*PRICE_COLUMNS)


def land_vintages(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """``land_prices`` with the vintage of each bar, as the prices table is stored."""
    return latest_vintage_rows(downloads_with_vintage(bars, requests))


def merge_vintages(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored and new bars, the newest vintage of each (date, ticker) winning."""
    return latest_vintage_rows(stored.unionByName(batch))


def run_batch(bars: DataFrame, requests: DataFrame, run_id: int) -> DataFrame:
    """Cleaned bars of one run's requests (all attempts), exact copies once.

    No vintage is chosen: two requests returning the same (date, ticker) give
    two rows, which a keyed first load must reject.
    """
    req = requests.where(F.col("run_id") == F.lit(run_id)).select("request_id")
    joined = bars.join(req, "request_id", "inner")
    return (
        clean_values(joined, keep=("request_id",))
        .dropDuplicates()
        .select(*PRICE_COLUMNS)
    )
