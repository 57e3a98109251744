"""Find passages of benchmark questions and answers in documents.

Every run of ``window`` words of a benchmark item becomes a pattern of one Aho-Corasick
automaton, which then reads each normalised text once.  Normalised means lower case for A-Z
and one space between words; hits are reported as offsets in the original text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches, stored

#: A word is a run of letters, digits and anything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: UTF-8 bytes in lower case, with a space for every byte that is no part of a word.
NORMAL = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))

SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in ("first_word", "last_word", "start", "end")]))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def _spaced(words: list[bytes]) -> str:
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


@functools.lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """The automaton of all windows of ``items (id, text)``; None if they have no words."""
    holders: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at : at + window]
            holders.setdefault(_spaced(part), (len(part), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for pattern, value in holders.items():
        found.add_word(pattern, value)
    found.make_automaton()
    return found if holders else None


def scan(text: str | None, patterns: ahocorasick.Automaton | None, known: list[dict] | None = None) -> tuple[int, list[dict], set[str]]:
    """Number of words, merged spans of hit words (``known`` ones included) and items found in ``text``."""
    words, items, ranges = _words(text), set(), [(s["first_word"], s["last_word"]) for s in known or []]
    normal = _spaced(words)
    hits = list(patterns.iter(normal)) if patterns and words else []
    if hits:
        gaps = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
        for last, (end, (size, holders)) in zip(np.searchsorted(gaps, [end for end, _ in hits]).tolist(), hits):
            ranges.append((last - size, last - 1))
            items |= holders
    if not ranges:
        return len(words), [], items
    step = np.zeros(len(words) + 1, np.int64)
    first, last = np.array(ranges).T
    np.add.at(step, first, 1)
    np.add.at(step, last + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(step) > 0, prepend=False))
    places = [m.span() for m in WORD.finditer(text)]
    spans = [
        {"first_word": a, "last_word": b - 1, "start": places[a][0], "end": places[b - 1][1]}
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())
    ]
    return len(words), spans, items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_bytes: int = 1 << 20) -> DataFrame:
    """Mark the words of ``docs (doc_id, text)`` that repeat ``window`` words of a ``benchmark (item_id, text)`` item.

    An item of fewer words counts as one window.  Returns one row per document: ``doc_id``,
    ``n_words``, ``spans`` (runs of marked words by number and by character offsets, end
    exclusive) and ``items`` (ids found, as sorted strings).

    Workers hold one automaton, which takes about 250 bytes per byte of benchmark text.  A
    benchmark of more than ``most_bytes`` is dealt into blocks, and the documents are read
    once for each.  Null and empty texts have no words and no spans; items without an id mark
    words but are not listed; repeated rows of documents each get their row, repeated items
    count once; an empty benchmark marks nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // most_bytes) or 1
    none = F.lit(None)
    spans = "array<struct<first_word:int,last_word:int,start:int,end:int>>"
    found = docs.select("doc_id", none.cast("long").alias("n_words"), none.cast(spans).alias("spans"), none.cast("array<string>").alias("items"), "text")
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).distinct().collect()
        held = tuple(sorted((r.item_id or "", r.text) for r in rows))
        found = _scanned(found, held, window) if block == n_blocks - 1 else stored(_scanned(found, held, window, keep_text=True))
    return found.withColumn("items", F.array_remove("items", ""))


def _scanned(found: DataFrame, items: tuple[tuple[str, str], ...], window: int, keep_text: bool = False) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(items)
    kept = found if keep_text else found.drop("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = automaton(shared.value, window)
        for batch in small_batches(batches, "text"):
            texts, known, before = (batch.column(c).to_pylist() for c in ("text", "spans", "items"))
            n, spans, held = zip(*(scan(t, patterns, k) for t, k in zip(texts, known)))
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(n, pa.int64()),
                "spans": pa.array(spans, SPANS),
                "items": pa.array([sorted(h.union(b or [])) for h, b in zip(held, before)], pa.list_(pa.string())),
            }
            if keep_text:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return found.mapInArrow(read, kept.schema)
