"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

Equal fingerprints are merged first.  The rest meet in buckets: a fingerprint is cut
into blocks, and two that differ in at most ``radius`` bits agree on at least two of
``radius + 2`` blocks, so one bucket for each pair of blocks misses nothing.  Within a
bucket the fingerprints are stored as bit planes.  One word operation compares a bit of
64 fingerprints with one other; carry-save counters add up the differences, and blocks in
which every count has passed the radius are given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches, stored, text_or_empty
from marketframe.llm.components import components

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
#: The lowest n bits set, for n from 0 to 64.
LOW = np.array([(1 << n) - 1 for n in range(65)], np.uint64)
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """XXH64 of each run of ``shingle`` words; of the whole sequence if it is shorter."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64, len(words) - shingle + 1)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array: each bit that more than half of its hashes have.

    Eight counters of a byte are added in one 64-bit sum, over at most 255 hashes.
    """
    n = np.array([len(h) for h in hashes])
    out = np.zeros(len(n), np.uint64)
    full = np.flatnonzero(n)
    if not len(full):
        return out
    flat = np.concatenate([hashes[i] for i in full])
    runs = -(-n[full] // 255)
    owner = np.repeat(np.arange(len(full)), runs)
    first = np.cumsum(runs) - runs
    base = np.cumsum(n[full]) - n[full]
    starts = base[owner] + 255 * (np.arange(len(owner)) - first[owner])
    for shift in range(8):
        part = np.add.reduceat((flat >> np.uint64(shift)) & LANES, starts)
        lanes = np.add.reduceat(part.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        more = 2 * lanes > n[full][:, None]
        for byte in range(8):
            out[full] |= more[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` of every document; a text without words has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            prints = majority_bits([shingle_hashes(t, shingle) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked members one label, the smallest of their positions."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label = label[label]


def near_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all prints of one key which differ in at most ``radius`` bits.

    ``keys`` must be sorted.  Each connected set is returned as a star, not as all its pairs.
    """
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    size = np.diff(edge)
    prints = prints[np.repeat(size > 1, size)]
    size = size[size > 1]
    m = len(prints)
    label = np.arange(m)
    if not m:
        return prints, prints
    words = -(-m // 64)
    start = np.full(words * 64, m)
    end = np.full(words * 64, m)
    start[:m] = np.repeat(np.cumsum(size) - size, size)
    end[:m] = np.repeat(np.cumsum(size), size)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:m] = np.unpackbits(prints.view(np.uint8).reshape(m, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    start, end, lane = start.reshape(words, 64), end.reshape(words, 64), np.arange(words * 64).reshape(words, 64)
    wide = radius.bit_length()
    ahead, active = 0, np.arange(words)
    while len(active):
        for part in np.array_split(active, -(-len(active) // 512)):
            at = 64 * (part + ahead)[:, None]
            same = LOW[np.clip(end[part] - at, 0, 64)] & ~LOW[np.clip(np.maximum(start[part], lane[part] + 1) - at, 0, 64)]
            over = np.zeros_like(same)
            # counters begin so high that they run over at radius + 1
            count = [np.full_like(same, ONES if ((1 << wide) - 1 - radius) >> k & 1 else 0) for k in range(wide)]
            for bit in range(64):
                carry = planes[bit][part + ahead][:, None] ^ (np.uint64(0) - bits[64 * part[:, None] + np.arange(64), bit].astype(np.uint64))
                for k in range(wide):
                    count[k], carry = count[k] ^ carry, count[k] & carry
                over |= carry
                if bit % 16 == 15:
                    alive = ((~over & same) != 0).any(axis=1)
                    if not alive.all():
                        part, same, over, count = part[alive], same[alive], over[alive], [c[alive] for c in count]
                        if not len(part):
                            break
            row, col = np.nonzero(~over & same) if len(part) else (np.empty(0, int),) * 2
            if len(row):
                hit = np.unpackbits((~over & same)[row, col].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                which, other = np.nonzero(hit)
                label = _unite(label, (64 * part[row] + col)[which], 64 * (part[row][which] + ahead) + other)
        ahead += 1
        active = active[active + ahead < words]
        active = active[end[active, 63] > 64 * (active + ahead)]
    linked = label != np.arange(m)
    return prints[linked], prints[label[linked]]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of a partition that is sorted by key."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def out(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
        a, b = near_links(k, p, radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
        done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if done:
            yield out(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
    if len(keys):
        yield out(keys, prints)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links can reach.  Null and empty texts have
    fingerprint 0 and are linked like any other.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle))
    blocks = radius + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [
        F.xxhash64(F.lit(at), F.col("fingerprint").bitwiseAND(F.lit(signed[i])), F.col("fingerprint").bitwiseAND(F.lit(signed[j])))
        for at, (i, j) in enumerate(combinations(range(blocks), 2))
    ]
    buckets = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    spread = buckets.repartition("key").sortWithinPartitions("key")
    links = spread.mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    label = components(links).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(label, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "label").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, columns unchanged.

    Rows that share an id count as one document.  Rows without an id all stay.
    """
    kept = near_duplicates(docs.where("doc_id is not null"), shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
