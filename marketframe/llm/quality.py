"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, but it is single passages that make a document good
or bad.  Every passage is encoded by how its characters follow one another.  A gated
attention network learns from document labels how much each passage counts, and the score
comes from the passages' weighted mean.  The model is small and is fitted on a bounded
sample; scoring reads every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches, text_or_empty

PASSAGE = 512
#: Classes of a UTF-8 byte: lower, upper, digit, space, line end, stop, comma, other mark, bar, other symbol, first and later bytes of a longer character.
CLASSES = 12
CLASS = np.full(256, 9, np.uint8)
for _chars, _class in (("abcdefghijklmnopqrstuvwxyz", 0), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), ("0123456789", 2), (" \t", 3), ("\n\r", 4), (".", 5), (",", 6), (";:'\"-()?", 7), ("|", 8)):
    CLASS[np.frombuffer(_chars.encode(), np.uint8)] = _class
CLASS[0xC0:], CLASS[0x80:0xC0] = 10, 11
FEATURES = CLASSES * CLASSES + 3


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (at least one).

    A passage is ``PASSAGE`` bytes.  Features are the shares of its class pairs, the share
    of its 8-byte strings that it holds twice or more, and the logarithms of its own and its
    document's length.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    size = np.array([len(r) for r in raw])
    n = np.maximum(1, -(-size // PASSAGE))
    flat = np.frombuffer(b"".join(raw) + b"\n" * 8, np.uint8)
    # all tasks encode at the same time, so arrays with a number for each byte are kept narrow
    kind = CLASS[flat]
    pair = kind[:-8] * np.uint8(CLASSES) + kind[1:-7]
    within = np.arange(len(pair), dtype=np.int32)
    within -= np.repeat((np.cumsum(size) - size).astype(np.int32), size)
    within //= PASSAGE
    owner = np.repeat((np.cumsum(n) - n).astype(np.int32), size)
    owner += within
    total = int(n.sum())
    length = np.bincount(owner, minlength=total)
    cell = owner.astype(np.int64)
    cell *= CLASSES**2
    cell += pair
    counts = np.bincount(cell, minlength=total * CLASSES**2).reshape(total, -1)
    del within, cell
    words = np.lib.stride_tricks.as_strided(flat, (-(-len(pair) // 3), 8), (3, 1)).copy().view(np.uint64).ravel()
    key = words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24) | owner[::3].astype(np.uint64) << np.uint64(40)
    key.sort()
    again = np.flatnonzero(key[1:] == key[:-1])
    repeats = np.bincount((key[again] >> np.uint64(40)).astype(np.int64), minlength=total)
    x = np.empty((total, FEATURES), np.float32)
    x[:, :-3] = np.sqrt(counts / np.maximum(length, 1)[:, None])
    x[:, -3] = 3 * repeats / np.maximum(length, 1)
    x[:, -2] = np.log1p(length) / 6
    x[:, -1] = np.log1p(np.repeat(size, n)) / 10
    return x, n


@dataclass
class Network:
    """``h = tanh(x P)``; attention ``w (tanh(h V) * sigmoid(h U))``; score ``sigmoid(z c + b)``."""

    p: np.ndarray
    v: np.ndarray
    u: np.ndarray
    w: np.ndarray
    c: np.ndarray
    b: np.ndarray

    @classmethod
    def start(cls, seed: int, width: int = 24, gate: int = 12) -> Network:
        r = np.random.default_rng(seed)
        draw = lambda *s: r.normal(0, 1 / np.sqrt(s[0]), s)
        return cls(draw(FEATURES, width), draw(width, gate), draw(width, gate), draw(gate), draw(width), np.zeros(1))

    def forward(self, x: np.ndarray, n: np.ndarray) -> tuple:
        first = np.cumsum(n) - n
        h = np.tanh(x @ self.p)
        t, g = np.tanh(h @ self.v), 1 / (1 + np.exp(-(h @ self.u)))
        a = np.exp((t * g) @ self.w)
        a /= np.repeat(np.add.reduceat(a, first), n)
        z = np.add.reduceat(a[:, None] * h, first)
        return h, t, g, a, z, 1 / (1 + np.exp(-(z @ self.c + self.b)))

    def fit(self, x: np.ndarray, n: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.01, decay: float = 1e-4) -> None:
        """Adam on the mean cross-entropy of all documents."""
        x, first, names = x.astype(np.float64), np.cumsum(n) - n, ("p", "v", "u", "w", "c", "b")
        m = {k: 0.0 for k in names}
        s = {k: 0.0 for k in names}
        for step in range(1, steps + 1):
            h, t, g, a, z, score = self.forward(x, n)
            slope = (score - y) / len(y)
            dz = np.repeat(slope[:, None] * self.c, n, axis=0)
            da = (dz * h).sum(axis=1)
            da = a * (da - np.repeat(np.add.reduceat(a * da, first), n))
            dt, dg = da[:, None] * self.w * g * (1 - t * t), da[:, None] * self.w * t * g * (1 - g)
            dh = (a[:, None] * dz + dt @ self.v.T + dg @ self.u.T) * (1 - h * h)
            grads = {"p": x.T @ dh, "v": h.T @ dt, "u": h.T @ dg, "w": (t * g).T @ da, "c": z.T @ slope, "b": slope.sum(keepdims=True)}
            for k in names:
                grad = grads[k] + decay * getattr(self, k)
                m[k] = 0.9 * m[k] + 0.1 * grad
                s[k] = 0.999 * s[k] + 0.001 * grad * grad
                setattr(self, k, getattr(self, k) - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.999**step)) + 1e-8))


def held_out() -> Column:
    """Documents whose labels are never learnt from: a third, by checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def fit(docs: DataFrame, labels: DataFrame, most: int = 4000, most_bytes: int = 8 << 20, steps: int = 250, seed: int = 7) -> Network:
    """Fit on labelled documents outside the held-out third.

    Documents are taken in order of a hash of their id, up to ``most`` of them and as long as
    their texts have at most ``most_bytes`` together.  Every passage of a document that is taken
    is learnt from; only the passages' features come to the driver.  Without any label the
    network stays neutral.
    """
    chosen = (
        labels.where(~held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).join(F.broadcast(chosen), "doc_id")  # at most ``most`` ids
    upto = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    taken = sizes.withColumn("upto", upto).where(F.col("upto") <= most_bytes).select("doc_id", "quality").distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            x, n = encode(batch.column("text").to_pylist())
            parts = np.split(x.astype(np.float16), np.cumsum(n)[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([p.tobytes() for p in parts], pa.binary()), batch.column("quality")], ["doc_id", "x", "quality"])

    sample = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(taken), "doc_id")
    sample = sample.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
    rows = sorted(tuple(r) for r in sample.mapInArrow(features, "doc_id long, x binary, quality int").collect())
    network = Network.start(seed)
    if not rows:
        network.c[:] = 0
        return network
    parts = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for _, x, _ in rows]
    network.fit(np.concatenate(parts), np.array([len(p) for p in parts]), np.array([q for *_, q in rows], float), steps)
    return network


def _scores(network: Network, texts: list[str]) -> np.ndarray:
    return network.forward(*encode(texts))[-1]


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` of every document.

    A null text counts as empty and is scored too.  Repeated rows each get their score, an empty
    table gives an empty result, and extra columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(network, batch.column("text").to_pylist()))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, columns unchanged.

    A null text counts as empty.  Repeated rows stay or go together; an empty table stays empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            yield batch.filter(pa.array(_scores(network, [t or "" for t in batch.column("text").to_pylist()]) >= least))

    return docs.mapInArrow(run, docs.schema)
