"""What the conversation operators share: turns in order, and groups that are read as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of one conversation that are numbered together.
BLOCK = 1024


def fingerprint(*columns: str | Column) -> list[Column]:
    """128 bits in two columns, ``k1`` and ``k2``, that stand for the values of ``columns``."""
    return [F.xxhash64(F.lit(seed), *columns).alias(f"k{seed}") for seed in (1, 2)]


def tie_order() -> list[Column]:
    """Sort columns for rows of one turn: role, start of the text, then the whole text's fingerprint."""
    return [F.col("role"), F.substring("text", 1, 32), *fingerprint("role", "text")]


def placed(turns: DataFrame) -> DataFrame:
    """Add ``place``, each row's number from 1 in its conversation by turn, null first.

    Blocks of turn numbers are numbered on their own and shifted by what stands before them,
    so a long conversation spreads over many tasks.  ``turns`` needs the columns
    ``conv_id, turn, tie``; rows with equal ``tie`` must be alike.
    """
    blocked = turns.withColumn("_block", F.coalesce(F.expr(f"turn div {BLOCK}"), F.lit(-(2**62))))
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocked.groupBy("conv_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
    shifts = counts.select("conv_id", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")).where("_before > 0")
    within = Window.partitionBy("conv_id", "_block").orderBy(F.asc_nulls_first("turn"), "tie")
    return (
        blocked.withColumn("_at", F.row_number().over(within))
        .join(shifts, ["conv_id", "_block"], "left")
        .withColumn("place", F.col("_at") + F.coalesce("_before", F.lit(0)))
        .drop("_block", "_at", "_before")
    )


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Consecutive rows with equal keys, as slices that are read one after another."""

    def slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            at = 0
            for key, same in groupby(zip(*(batch.column(k).to_pylist() for k in keys))):
                n = sum(1 for _ in same)
                yield key, batch.slice(at, n)
                at += n

    for key, parts in groupby(slices(), key=lambda part: part[0]):
        yield key, (part for _, part in parts)


def digests(pieces: DataFrame, keys: list[str], piece: str, separator: str) -> DataFrame:
    """SHA-256 of each group's pieces, joined by ``separator``: ``*keys, sha256``.

    Each group's rows must stand together, in order, in one partition.  They are read as a
    stream, so a group may be longer than memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in runs(batches, *keys):
            total, first = hashlib.sha256(), True
            for part in parts:
                joined = separator.join(part.column(piece).to_pylist())
                total.update((joined if first else separator + joined).encode())
                first = False
            yield pa.RecordBatch.from_pylist([dict(zip(keys, key)) | {"sha256": total.hexdigest()}], schema)

    narrow = pieces.select(*keys, piece)
    types = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32()}
    schema = pa.schema([(k, types[t]) for k, t in narrow.dtypes if k != piece] + [("sha256", pa.string())])
    ddl = ", ".join(f"`{k}` {t}" for k, t in narrow.dtypes if k != piece)
    return narrow.mapInArrow(digest, f"{ddl}, sha256 string")
