"""Deal documents into shards of near-equal bytes by Karmarkar-Karp differencing.

Documents with equal texts stay together.  Each such group starts as a partition of
the shards that holds its bytes in one part.  The two partial partitions with the
largest spread are combined again and again, the largest part of one with the
smallest of the other, until one is left.  Blocks of groups are combined in tasks of
bounded size; what a block leaves is one partial partition, and these are combined
in the same way, level by level.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import numbered, stored, text_or_empty

BLOCK = 20_000


def difference(items: list[list[int]], parts: int) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions into one.

    Returns, for each item, the part of the result that each of its parts went to, and
    the result's sums.  An item may list fewer than ``parts`` sums; the rest are zero.
    """
    nodes: list[tuple] = []
    heap = []
    for sums in items:
        full = list(sums) + [0] * (parts - len(sums))
        order = sorted(range(parts), key=lambda i: -full[i])
        ranked = [full[i] for i in order]
        nodes.append((order,))
        heap.append((ranked[-1] - ranked[0], len(nodes) - 1, ranked))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heap[0]
        both = [p + q for p, q in zip(x, reversed(y))]
        order = sorted(range(parts), key=lambda i: -both[i])
        ranked = [both[i] for i in order]
        nodes.append((order, a, b))
        heapq.heapreplace(heap, (ranked[-1] - ranked[0], len(nodes) - 1, ranked))
    final: list[list[int]] = [[]] * len(nodes)
    final[-1] = list(range(parts))
    for at in range(len(nodes) - 1, -1, -1):
        order, *children = nodes[at]
        went = [0] * parts
        for rank, part in enumerate(order):
            went[part] = final[at][rank]
        if children:
            final[children[0]] = went
            final[children[1]] = went[::-1]
        else:
            final[at] = went
    return final[: len(items)], heap[0][2]


def _combine(groups: DataFrame, parts: int, block: int) -> tuple[DataFrame, DataFrame]:
    """One level: the parts that each node's parts went to, and one node per block."""
    n_blocks = max(1, -(-groups.count() // block))

    def solve(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node")
        went, sums = difference([[int(v) for v in s] for s in pdf["sums"]], parts)
        leaf = [w[: len(s)] for w, s in zip(went, pdf["sums"])]
        own = pd.DataFrame({"node": pdf["node"], "parent": str(key[0]), "went": leaf, "sums": None})
        top = pd.DataFrame({"node": [str(key[0])], "parent": [None], "went": [None], "sums": [sums]})
        return pd.concat([own, top], ignore_index=True)

    blocked = groups.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)))
    done = stored(blocked.groupBy("block").applyInPandas(solve, "node string, parent string, went array<int>, sums array<bigint>"))
    return done.where("parent is not null").select("node", "parent", "went"), done.where("parent is null").select("node", "sums")


def shards_by_bytes(docs: DataFrame, n_shards: int = 16, block: int = BLOCK) -> DataFrame:
    """Give every document a shard: ``doc_id, size, text_crc32, shard, slot``.

    Size is the text's UTF-8 bytes plus 1.  Equal texts share a shard (a null text
    counts as empty), so a text with very many copies may make its shard the largest.
    Slots number a shard's rows from 0.  An empty table gives an empty result.
    """
    text = F.encode(text_or_empty(), "UTF-8")
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("node"),
    ))
    level = rows.groupBy("node").agg(F.array(F.sum("size")).alias("sums"))
    labels = None
    while True:
        went, level = _combine(level, n_shards, block)
        if labels is None:
            labels = went.select("node", "parent", F.col("went")[0].alias("shard"))
        else:
            up = went.select(F.col("node").alias("parent"), F.col("parent").alias("_parent"), "went")
            labels = labels.join(up, "parent").select("node", F.col("_parent").alias("parent"), F.element_at("went", F.col("shard") + 1).alias("shard"))
        if level.count() <= 1:
            break
    placed = stored(rows.join(labels.select("node", "shard"), "node"))
    return numbered(placed, ["shard"], ["doc_id"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
