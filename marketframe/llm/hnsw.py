"""Approximate nearest neighbours with one hierarchical small-world graph per shard.

Equal vectors become one node with its smallest ids.  A shard's nodes are dealt over
layers, each a small share of the one below.  In every layer a node is linked to near nodes
that lie in different directions, in flat arrays of fixed width.  Searches run in lockstep
for a block of queries: from the top layer down, each keeps its best nodes and looks at
their neighbours.  The shards' results are merged by exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import stored
from marketframe.llm.vectors import matrix, search_shards, usable

SHARD, LINKS, WIDTH, NEAR, BEAM, UPPER_BEAM = 4096, 16, 32, 48, 96, 32
INDEX = "shard long, dim int, ids array<array<bigint>>, vectors binary, layers array<binary>, links array<binary>"


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(-1)[:, None] + (b * b).sum(-1) - 2 * a @ b.T


def link_layer(x: np.ndarray) -> np.ndarray:
    """Up to ``WIDTH`` neighbours of each row of ``x``; unused places hold -1.

    Of its nearest rows a row keeps those that are nearer to it than to any row kept
    before; links go both ways, and a full row drops its farthest.
    """
    n, near = len(x), min(NEAR, len(x) - 1)
    out = np.full((n, WIDTH), -1, np.int32)
    if not near:
        return out
    source, target, length = [], [], []
    for at in range(0, n, 256):
        rows = np.arange(at, min(n, at + 256))
        far = _squared(x[rows], x)
        far[np.arange(len(rows)), rows] = np.inf
        close = np.argpartition(far, near - 1, axis=1)[:, :near]
        dist = np.take_along_axis(far, close, axis=1)
        order = np.argsort(dist, axis=1)
        close, dist = np.take_along_axis(close, order, axis=1), np.take_along_axis(dist, order, axis=1)
        c = x[close]
        norm = (c * c).sum(-1)
        between = norm[:, :, None] + norm[:, None, :] - 2 * c @ c.transpose(0, 2, 1)
        kept = np.zeros((len(rows), near), bool)
        for j in range(near):
            kept[:, j] = (~kept[:, :j] | (between[:, j, :j] > dist[:, j, None])).all(axis=1) & (kept[:, :j].sum(axis=1) < LINKS)
        kept[:, : LINKS // 4] = True
        r, j = np.nonzero(kept)
        source.append(rows[r])
        target.append(close[r, j])
        length.append(dist[r, j])
    s, t, d = map(np.concatenate, (source, target, length))
    s, t, d = np.concatenate([s, t]), np.concatenate([t, s]), np.concatenate([d, d])
    _, once = np.unique(s * n + t, return_index=True)
    once = once[np.lexsort((d[once], s[once]))]
    s, t = s[once], t[once]
    place = np.arange(len(s)) - np.searchsorted(s, s)
    fits = place < WIDTH
    out[s[fits], place[fits]] = t[fits]
    return out


def pieces(links: np.ndarray) -> np.ndarray:
    """For each node, the least node that it reaches over links that go both ways."""
    n = len(links)
    a, place = np.nonzero(links >= 0)
    b = links[a, place].astype(np.int64)
    both = np.isin(b * n + a, a * n + b)
    a, b = a[both], b[both]
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def build_graph(x: np.ndarray, seed: int = 1) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Nodes of each layer, the whole shard first, and their links by place in the layer.

    A layer holds a random share of the one below and a node of each of its pieces that no
    links join, so that a search from the top can enter every group of vectors.
    """
    order = np.random.default_rng(seed).permutation(len(x))
    rank = np.argsort(order)
    layers, links = [np.arange(len(x))], [link_layer(x)]
    while True:
        nodes, piece = layers[-1], pieces(links[-1])
        by_rank = np.argsort(rank[nodes])
        _, first = np.unique(piece[by_rank], return_index=True)
        above = np.union1d(nodes[by_rank[: len(nodes) // LINKS]], nodes[by_rank[first]])
        if len(above) < 2 or 2 * len(above) > len(nodes):
            return layers, links
        layers.append(above)
        links.append(link_layer(x[above]))


def _beam(x: np.ndarray, links: np.ndarray, q: np.ndarray, entry: np.ndarray, beam: int, step: int = 4) -> np.ndarray:
    """The ``beam`` best places of a layer that each query reaches from its entries, nearest first; -1 is none."""
    m = len(q)
    rows = np.arange(m)[:, None]
    seen = np.zeros((m, len(x) + 1), bool)
    seen[:, -1] = True
    best = np.full((m, beam), -1)
    best[:, : entry.shape[1]] = entry[:, :beam]
    seen[rows, best] = True
    dist = np.where(best >= 0, ((x[best] - q[:, None]) ** 2).sum(-1), np.inf)
    open_ = best >= 0
    while True:
        active = np.flatnonzero(open_.any(axis=1))
        if not len(active):
            break
        at = np.arange(len(active))[:, None]
        pick = np.argsort(np.where(open_[active], dist[active], np.inf), axis=1)[:, :step]
        chosen = np.where(open_[active[:, None], pick], best[active[:, None], pick], -1)
        open_[active[:, None], pick] = False
        new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        far = np.full(new.shape, np.inf)
        r, c = np.nonzero(new >= 0)
        far[r, c] = ((x[new[r, c]] - q[active[r]]) ** 2).sum(-1)
        every, fars = np.concatenate([best[active], new], axis=1), np.concatenate([dist[active], far], axis=1)
        opens = np.concatenate([open_[active], new >= 0], axis=1)
        keep = np.argsort(fars, axis=1, kind="stable")[:, :beam]
        best[active], dist[active], open_[active] = every[at, keep], fars[at, keep], opens[at, keep]
    return best


def search_graph(x: np.ndarray, layers: list[np.ndarray], links: list[np.ndarray], q: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The nodes nearest to each query, nearest first; -1 fills up."""
    entry = np.tile(np.arange(min(len(layers[-1]), beam)), (len(q), 1))
    for level in range(len(layers) - 1, -1, -1):
        nodes = layers[level]
        found = _beam(x[nodes], links[level], q, entry, beam if level == 0 else min(beam, UPPER_BEAM))
        if level == 0:
            return found
        entry = np.where(found >= 0, np.searchsorted(layers[level - 1], nodes[found]), -1)
    return entry


def build_index(vectors: DataFrame, ids_kept: int, shard: int = SHARD) -> DataFrame:
    """One row per shard: ids and vectors of its nodes, layers and links as flat arrays.

    A node stands for all rows with one vector and lists their ``ids_kept`` smallest ids;
    larger ones could not be among the nearest ``ids_kept - 1`` of any query.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = stored(
        vectors.withColumn("_place", place).where(F.col("_place") <= ids_kept)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    n_shards = max(1, -(-nodes.count() // shard))

    def build(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
        layers, links = build_graph(x)
        row = (*key, [list(i) for i in pdf["ids"]], x.tobytes(), [v.astype(np.int64).tobytes() for v in layers], [v.tobytes() for v in links])
        return pd.DataFrame([row], columns=[f.split()[0] for f in INDEX.split(", ")])

    keyed = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(n_shards))).withColumn("dim", F.size("vector"))
    return stored(keyed.groupBy("shard", "dim").applyInPandas(build, INDEX))


def nearest(embeddings: DataFrame, every: int = 100, k: int = 10, beam: int = BEAM) -> DataFrame:
    """About the ``k`` nearest rows by Euclidean distance for each query.

    Queries are the rows whose id is divisible by ``every``; every other row is a candidate.
    Returns ``query_id, rank, vec_id, score`` with exact distances, ties to the smaller id.
    Vectors that are null, empty, zero or hold null or non-finite components take no part;
    rows that share an id are candidates each on their own, and an empty table gives none.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    fit = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    vectors = stored(embeddings.where(fit).select(F.col("vec_id").cast("long"), doubles.alias("vector")))
    queries = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")

    def load(row: dict) -> tuple:
        ids = row["ids"].as_py()
        x = np.frombuffer(row["vectors"].as_py()).reshape(len(ids), -1)
        layers = [np.frombuffer(v, np.int64) for v in row["layers"].as_py()]
        return ids, x, layers, [np.frombuffer(v, np.int32).reshape(-1, WIDTH) for v in row["links"].as_py()]

    def search(shard: tuple, query_ids: np.ndarray, asked: object) -> tuple:
        ids, x, layers, links = shard
        q, out = matrix(asked, np.float64), []
        for own, vector, found in zip(query_ids.tolist(), q, search_graph(x, layers, links, q, beam)[:, : k + 1]):
            found = found[found >= 0]
            exact = np.sqrt(((x[found] - vector) ** 2).sum(axis=1)).tolist()
            out += [(own, i, d) for node, d in zip(found, exact) for i in ids[node] if i != own]
        return tuple(np.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()), (np.int64, np.int64, np.float64)))

    return search_shards(build_index(vectors, k + 1), queries, load, search, "double", k)
