"""Remove long strings that an earlier document holds too, with suffix arrays.

Any string of ``length`` bytes has a sample: the least of its short rolling hashes.  Equal
strings have equal samples, so a string can only recur where its sample does.

1. Every document sends the samples of its strings to buckets by value; a bucket reports
   those that occur in two different texts.
2. Around each reported sample a document cuts out the stretch of bytes whose strings have
   it, and sends it to a shard by sample.
3. A shard builds a suffix array over its stretches by induced sorting.  Runs of suffixes
   whose common prefix reaches ``length`` are one string; all documents but the one with
   the smallest id lose it.
4. The removed ranges come back to the texts.

Texts, samples and stretches travel in blocks of bounded size, never one row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches, stored, text_or_empty
from marketframe.llm.suffixes import shares_prefix, suffix_array

LENGTH, GRAM, BLOCK_BYTES, CHUNK = 50, 16, 24 << 20, 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
NO_DOC = np.iinfo(np.int64).max


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def samples(raw: list[bytes], length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one sample: the joined bytes, then text, start, number of strings, sample.

    Strings have ``length`` bytes, and the hashes cover ``gram`` of them, from ``GRAM`` to twice as many.
    """
    size = np.array([len(r) for r in raw], np.int64)
    flat = np.frombuffer(b"".join(raw) + bytes(64), np.uint8)
    h, power, width = flat.astype(np.uint64) + np.uint64(1), int(ODD), 1
    while width < GRAM:
        h = h[:-width] * np.uint64(power) + h[width:]
        power, width = power * power % (1 << 64), 2 * width
    if gram > GRAM:
        h = _mix(h[: GRAM - gram]) * ODD + h[gram - GRAM :]
    least, span, width = _mix(h), length - gram + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    full = np.flatnonzero(size >= length)
    n = size[full] - length + 1
    first = (np.cumsum(size) - size)[full]
    place = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    value = least[place]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    new[(np.cumsum(n) - n)] = True
    at = np.flatnonzero(new)
    owner = full[np.searchsorted(np.cumsum(n), at, side="right")]
    return flat, owner, place[at], np.diff(at, append=len(value)), value[at]


def _blobs(keys: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per key with each column's values as bytes."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    ends = np.append(first[1:], len(keys))
    rows = {"to": found.astype(np.int32)}
    for name, values in columns.items():
        values = values[order]
        rows[name] = [values[a:b].tobytes() for a, b in zip(first, ends)]
    return pd.DataFrame(rows)


def _joined(blobs: pd.Series, dtype: object) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype)


def _bucket(value: np.ndarray, n: int) -> np.ndarray:
    return ((value * ODD) >> np.uint64(33)).astype(np.int64) % n


def shared_samples(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Documents and samples that occur in two different texts; of equal texts only the first counts."""
    key, doc, text = [], [], []
    for r in pdf.itertuples():
        owner = np.frombuffer(r.owner, np.uint16)
        key.append(np.frombuffer(r.value, np.uint64))
        doc.append(np.frombuffer(r.docs, np.int64)[owner])
        text.append(np.frombuffer(r.texts, np.int64)[owner])
    key, doc, text = map(np.concatenate, (key, doc, text))
    order = np.argsort(key)
    first = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
    t = text[order]
    mixed = np.minimum.reduceat(t, first) != np.maximum.reduceat(t, first)
    chosen = order[np.repeat(mixed, np.diff(first, append=len(key)))]
    chosen = chosen[np.lexsort((doc[chosen], text[chosen], key[chosen]))]
    k, t = key[chosen], text[chosen]
    lead = np.ones(len(k), bool)
    lead[1:] = (k[1:] != k[:-1]) | (t[1:] != t[:-1])
    return doc[chosen][lead], k[lead]


def removed_ranges(value: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of bytes that documents lose among stretches that are grouped by sample."""
    at = np.cumsum(size) - size
    # equal stretches of one sample stand in the suffix array once, with their smallest document
    known: dict[bytes, int] = {}
    which = np.fromiter((known.setdefault(data[a : a + n], len(known)) for a, n in zip(at.tolist(), size.tolist())), np.int64, len(at))
    least = np.full(len(known), NO_DOC)
    np.minimum.at(least, which, doc)
    text = np.frombuffer(b"\0".join(known) + b"\0", np.uint8)
    length = np.fromiter(map(len, known), np.int64, len(known))
    first = np.cumsum(length + 1) - length - 1
    owner = np.repeat(np.arange(len(known)), length + 1)
    whole = np.arange(len(text)) - first[owner] <= length[owner] - LENGTH
    sa = suffix_array(text, LENGTH)
    same = shares_prefix(text, sa, LENGTH)
    inside = whole[sa]
    same &= inside & np.concatenate([[False], inside[:-1]])
    head = np.flatnonzero(~same)
    holder = np.where(inside, least[owner[sa]], NO_DOC)
    smallest = np.empty(len(text), np.int64)
    smallest[sa] = np.repeat(np.minimum.reduceat(holder, head), np.diff(head, append=len(sa)))
    n = size - LENGTH + 1
    row = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    lost = smallest[first[which[row]] + offset] < doc[row]
    before = np.concatenate([[False], lost[:-1]]) & (offset > 0)
    after = np.append(lost[1:] & (offset[1:] > 0), False)
    begin, stop = lost & ~before, lost & ~after
    b, e = np.flatnonzero(begin), np.flatnonzero(stop)
    return doc[row[b]], start[row[b]] + offset[b], start[row[e]] + offset[e] + LENGTH


def without_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove from each text every byte of a 50-byte string that also starts in an earlier document.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` with the bytes that are left.
    Earlier means a smaller id; rows without an id lose nothing and take nothing, and rows
    that share an id do not affect each other.  A null text counts as empty.  Strings are judged
    on the input, and do not reach over the end of a text.
    """
    text = F.encode(text_or_empty(), "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("data"), F.xxhash64("text", F.crc32(text)).alias("same"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_bytes))
    sent = rows.where(F.col("doc_id").isNotNull() & (F.length("data") >= LENGTH))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "data"):
            _, owner, _, _, value = samples(batch.column("data").to_pylist())
            ids, same = batch.column("doc_id").to_numpy(), batch.column("same").to_numpy()
            to = _bucket(value, n_blocks)
            order = np.argsort(to, kind="stable")
            found, first = np.unique(to[order], return_index=True)
            for part, a, b in zip(found, first, np.append(first[1:], len(order))):
                yield one(part, owner[order[a:b]], value[order[a:b]], ids, same)

    def one(part: int, owner: np.ndarray, value: np.ndarray, ids: np.ndarray, same: np.ndarray) -> pa.RecordBatch:
        present, owner = np.unique(owner, return_inverse=True)
        cells = (owner.astype(np.uint16), value, ids[present], same[present])
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([c.tobytes()]) for c in cells)], ["to", "owner", "value", "docs", "texts"])

    def report(pdf: pd.DataFrame) -> pd.DataFrame:
        doc, value = shared_samples(pdf)
        return _blobs(_bucket(doc.astype(np.uint64), n_blocks), {"docs": doc, "value": value})

    wide = "to int, owner binary, value binary, docs binary, texts binary"
    shared = stored(sent.mapInArrow(send, wide).groupBy("to").applyInPandas(report, "to int, docs binary, value binary"))

    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(_bucket(ids.fillna(0).to_numpy(np.int64).astype(np.uint64), n_blocks).astype(np.int32))

    block = F.pandas_udf(block_of, "int")
    placed = rows.withColumn("to", block("doc_id"))

    def cut(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        texts = texts[texts["doc_id"].notna() & (texts["data"].map(len) >= LENGTH)]
        if len(found) and len(texts):
            wanted = np.unique(_joined(found["value"], np.uint64) ^ _mix(_joined(found["docs"], np.int64).astype(np.uint64)))
            sizes = texts["data"].map(len).to_numpy()
            part = np.cumsum(sizes) // (4 << 20)
            for p in np.unique(part):
                some = texts[part == p]
                ids = some["doc_id"].to_numpy(np.int64)
                flat, owner, place, n, value = samples(list(some["data"]))
                hit = np.flatnonzero(np.isin(value ^ _mix(ids[owner].astype(np.uint64)), wanted))
                base = np.cumsum(sizes[part == p]) - sizes[part == p]
                owner, place, n, value = owner[hit], place[hit], n[hit], value[hit]
                to = _bucket(value, n_blocks)
                order = np.lexsort((value, to))
                to, first = np.unique(to[order], return_index=True)
                raw, size = flat.tobytes(), n + LENGTH - 1
                for t, a, b in zip(to, first, np.append(first[1:], len(order))):
                    o = order[a:b]
                    data = b"".join([raw[x : x + y] for x, y in zip(place[o].tolist(), size[o].tolist())])
                    out.append((t, value[o].tobytes(), ids[owner[o]].tobytes(), (place[o] - base[owner[o]]).tobytes(), size[o].tobytes(), data))
        return pd.DataFrame(out, columns=["to", "value", "docs", "start", "size", "data"])

    stretches = placed.groupBy("to").cogroup(shared.groupBy("to")).applyInPandas(
        cut, "to int, value binary, docs binary, start binary, size binary, data binary"
    )

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        value = _joined(pdf["value"], np.uint64)
        doc, start, size = (_joined(pdf[c], np.int64) for c in ("docs", "start", "size"))
        data, at = b"".join(pdf["data"]), np.cumsum(size) - size
        order = np.argsort(value, kind="stable")
        upto = np.cumsum(size[order])
        edges, done = [0], 0
        last = np.flatnonzero(np.append(value[order][1:] != value[order][:-1], True))
        for e in last:
            if upto[e] - done >= CHUNK or e == last[-1]:
                edges.append(e + 1)
                done = upto[e]
        found = []
        for a, b in zip(edges, edges[1:]):
            o = order[a:b]
            part = b"".join([data[x : x + y] for x, y in zip(at[o].tolist(), size[o].tolist())])
            found.append(removed_ranges(value[o], doc[o], start[o], size[o], part))
        doc, begin, end = map(np.concatenate, zip(*found))
        return _blobs(_bucket(doc.astype(np.uint64), n_blocks), {"docs": doc, "begin": begin, "end": end})

    def whole_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            doc, end = pdf["doc_id"].to_numpy(np.int64), pdf["n"].to_numpy(np.int64)
            yield _blobs(_bucket(doc.astype(np.uint64), n_blocks), {"docs": doc, "begin": np.zeros_like(doc), "end": end})

    sizes = sent.select("doc_id", "same", F.length("data").alias("n"))
    copies = sizes.join(sizes.groupBy("same").agg(F.min("doc_id").alias("_first")), "same").where("doc_id > _first").select("doc_id", "n")
    lists = "to int, docs binary, begin binary, end binary"
    ranges = stored(stretches.groupBy("to").applyInPandas(compare, lists).unionByName(copies.mapInPandas(whole_texts, lists)))

    def remove(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        doc, begin, end = (_joined(found[c], np.int64) for c in ("docs", "begin", "end"))
        order = np.argsort(doc, kind="stable")
        doc, begin, end = doc[order], begin[order], end[order]
        out = []
        for r in texts.itertuples():
            a, b = np.searchsorted(doc, [r.doc_id, r.doc_id + 1]) if pd.notna(r.doc_id) else (0, 0)
            if a == b:
                out.append((r.doc_id, len(r.data), 0, 0, r.data))
                continue
            step = np.zeros(len(r.data) + 1, np.int64)
            np.add.at(step, begin[a:b], 1)
            np.add.at(step, end[a:b], -1)
            lost = np.cumsum(step)[:-1] > 0
            spans = int(lost[0]) + int((lost[1:] & ~lost[:-1]).sum())
            out.append((r.doc_id, len(r.data), int(lost.sum()), spans, np.frombuffer(r.data, np.uint8)[~lost].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return placed.groupBy("to").cogroup(ranges.groupBy("to")).applyInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
