"""Multi-ticker quote frames: one row per frame and date, one entry per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.bars import VALUE_FIELDS, clean_values, latest_vintage


def quotes_long(frames: DataFrame) -> DataFrame:
    """Unstack frames into ``frame_id, fetched_at, date, ticker, open, high, low, close, volume``.

    Repeated frame rows (same frame and date) count once.  A ticker listed
    twice in a row keeps its first entry; this is resolved inside the row's
    array, so unstacking needs no shuffle beyond the copy removal.  Entries
    without any price are dropped.
    """
    rows = frames.dropDuplicates(["frame_id", "date"])
    tickers = F.transform("quotes", lambda q: q["ticker"])
    first = F.filter(
        "quotes", lambda q, i: F.array_position(tickers, q["ticker"]) == (i + 1).cast("long")
    )
    entries = rows.select("frame_id", "fetched_at", "date", F.inline(first))
    return clean_values(entries, keep=("frame_id", "fetched_at")).select(
        "frame_id", "fetched_at", "date", "ticker", *VALUE_FIELDS
    )


def merge_frames_and_downloads(frame_bars: DataFrame, download_bars: DataFrame) -> DataFrame:
    """One bar per (date, ticker) from both sources, the newest vintage winning.

    Vintage is the frame's ``fetched_at`` or the request's ``requested_at``; on
    equal vintages a download beats a frame, then the larger id wins.
    """
    frames = frame_bars.select(
        "date", "ticker", F.col("fetched_at").alias("vintage"), F.lit(0).alias("source"),
        F.col("frame_id").alias("source_id"), *VALUE_FIELDS,
    )
    downloads = download_bars.select(
        "date", "ticker", F.col("requested_at").alias("vintage"), F.lit(1).alias("source"),
        F.col("request_id").alias("source_id"), *VALUE_FIELDS,
    )
    return latest_vintage(frames.unionByName(downloads), order=("vintage", "source", "source_id"))
