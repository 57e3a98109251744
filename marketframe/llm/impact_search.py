"""Exact top-k inner products with an impact-ordered, score-at-a-time index.

Each shard keeps, for every dimension, postings cut into segments of about equal value.
A query takes the segments of all dimensions by descending impact, which is how much a
segment can add over the least that its dimension adds to anyone.  It stops only once the
bounds prove that few vectors can still be members of the result; those are rescored
exactly from their whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import stored
from marketframe.llm.vectors import matrix, search_shards, usable

SHARD, LEVELS, STEP = 8192, 24, 48
INDEX = "shard long, dim int, ids array<bigint>, vectors binary, postings binary, starts binary, low binary, high binary"


def postings(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers by dimension and level, segment starts, least and largest value of each segment."""
    n, d = x.shape
    least, most = x.min(axis=0), x.max(axis=0)
    level = np.minimum((x - least) * LEVELS // np.maximum(most - least + 1, 1), LEVELS - 1)
    order = np.argsort(level, axis=0, kind="stable")
    sizes = np.stack([np.bincount(level[:, j], minlength=LEVELS) for j in range(d)])
    starts = np.concatenate([[0], np.cumsum(sizes.ravel())])
    values = np.take_along_axis(x, order, axis=0).T.ravel()
    low, high = np.zeros(d * LEVELS, np.int64), np.zeros(d * LEVELS, np.int64)
    full = np.flatnonzero(sizes.ravel())
    low[full] = np.minimum.reduceat(values, starts[full])
    high[full] = np.maximum.reduceat(values, starts[full])
    return order.T.ravel().astype(np.int32), starts, low, high


def top_k(q: np.ndarray, skip: np.ndarray, x: np.ndarray, index: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the ``k`` largest products with ``q`` and their scores; rows in ``skip`` take no part."""
    post, starts, low, high = index
    n, d = x.shape
    filled = np.flatnonzero(np.diff(starts))
    dim, weight = filled // LEVELS, q[filled // LEVELS].astype(float)
    a, b = weight * low[filled], weight * high[filled]
    floor, ceil = np.minimum(a, b), np.maximum(a, b)
    base = np.full(d, np.inf)
    np.minimum.at(base, dim, floor)
    gain, impact = floor - base[dim], ceil - base[dim]
    spread = np.zeros(d)
    np.maximum.at(spread, dim, ceil - floor)
    order = np.argsort(-impact, kind="stable")
    sure = np.zeros(n)
    sure[skip] = -np.inf
    members = np.arange(n)
    for done in range(0, len(order), STEP):
        taken = order[done : done + STEP]
        rows = [post[a:b] for a, b in zip(starts[filled[taken]], starts[filled[taken] + 1])]
        sure += np.bincount(np.concatenate(rows), np.repeat(gain[taken], [len(r) for r in rows]), n)
        rest = order[done + STEP :]
        unseen = np.zeros(d)
        np.maximum.at(unseen, dim[rest], impact[rest])
        # a row still lacks at most the larger of its segment's spread and what is unseen, in each dimension
        slack = np.maximum(spread, unseen).sum() * (1 + 1e-9) + 1e-6
        if n <= k or (slack > sure.max() and len(rest)):
            continue
        members = np.flatnonzero(sure + slack >= np.partition(sure, n - k)[n - k])
        if len(members) <= max(4 * k, n // 16):
            break
    members = members[np.isfinite(sure[members])]
    score = x[members] @ q
    best = np.lexsort((members, -score))[:k]
    return members[best], score[best]


def build_index(vectors: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row of flat arrays per shard of about ``shard`` rows of ``vec_id, vector``."""
    n_shards = max(1, -(-vectors.count() // shard))

    def build(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vec_id")
        x = np.stack(pdf["vector"].to_numpy()).astype(np.int64)
        parts = [p.tobytes() for p in (x, *postings(x))]
        return pd.DataFrame([(*key, pdf["vec_id"].to_numpy(), *parts)], columns=[f.split()[0] for f in INDEX.split(", ")])

    keyed = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))).withColumn("dim", F.size("vector"))
    return stored(keyed.groupBy("shard", "dim").applyInPandas(build, INDEX))


def whole_numbers(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector`` with each component as ``floor(scale * x)``; unusable vectors are left out."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), numbers.alias("vector"))


def top_products(embeddings: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query.

    Queries are the rows whose id is divisible by ``every``; every other row is a candidate.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id.  Vectors that are
    null, empty or hold null or non-finite components take no part; an empty table gives none.
    """
    vectors = stored(whole_numbers(embeddings, scale))
    queries = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")

    def load(row: dict) -> tuple:
        ids = row["ids"].values.to_numpy()
        x = np.frombuffer(row["vectors"].as_py(), np.int64).reshape(len(ids), -1)
        return ids, x, tuple(np.frombuffer(row[c].as_py(), t) for c, t in (("postings", np.int32), ("starts", np.int64), ("low", np.int64), ("high", np.int64)))

    def search(shard: tuple, query_ids: np.ndarray, asked: object) -> tuple:
        ids, x, index = shard
        found = [top_k(q, np.flatnonzero(ids == own), x, index, k) for own, q in zip(query_ids, matrix(asked, np.int64))]
        return np.repeat(query_ids, [len(r) for r, _ in found]), ids[np.concatenate([r for r, _ in found])], np.concatenate([s for _, s in found])

    return search_shards(build_index(vectors), queries, load, search, "long", k, largest=True)
