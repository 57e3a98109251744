"""Shared steps of vector searches: usable rows, shards that queries stream past, merged results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shards that one task holds at most, on large indexes, and queries that are searched at once.
TOGETHER, BLOCK = 8, 1024


def usable(vector: Column) -> Column:
    """A vector that has components, none of them null or non-finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def matrix(vectors: pa.Array, dtype: type) -> np.ndarray:
    """Equally long lists as one matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(dtype)


def best_found(found: list[tuple], k: int, sign: int) -> pa.RecordBatch:
    """The ``k`` best of each query among several shards' finds, ties to the smaller id."""
    query, vec, score = map(np.concatenate, zip(*found))
    order = np.lexsort((vec, sign * score, query))
    query, vec, score = query[order], vec[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (query, vec, score)], ["query_id", "vec_id", "score"])


def search_shards(index: DataFrame, queries: DataFrame, load: Callable, search: Callable, score: str, k: int, largest: bool = False) -> DataFrame:
    """The ``k`` best of each query over all shards of an index, ranked from 1, ties to the smaller id.

    ``index`` has one row per shard, with its number of dimensions ``dim``; ``queries`` has
    ``query_id, vector`` and only meets shards of its own number of dimensions.  A task takes
    about ``TOGETHER`` shards at most, opens each once with ``load(row)`` and then lets all
    queries stream past: ``search(shard, ids, vectors)`` gives query ids, found ids and scores.
    """
    spark, n_shards = index.sparkSession, index.count()
    n_tasks = max(1, min(n_shards, max(n_shards // TOGETHER, 3 * spark.sparkContext.defaultParallelism)))
    held = index.withColumns({"task": F.pmod("shard", F.lit(n_tasks)).cast("int"), "asks": F.lit(False)})
    asked = queries.select("query_id", "vector", F.size("vector").alias("dim"), F.lit(True).alias("asks"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))).alias("task"))
    met = held.unionByName(asked, allowMissingColumns=True).repartitionById(n_tasks, "task").sortWithinPartitions("dim", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, dim = [], None
        for batch in batches:
            dims, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("dim", "asks"))
            edges = np.flatnonzero((dims[1:] != dims[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if b == a:
                    continue
                if dims[a] != dim:
                    shards, dim = [], dims[a]
                if not asks[a]:
                    shards += [load({name: batch.column(name)[i] for name in batch.schema.names}) for i in range(a, b)]
                    continue
                for at in range(a, b if shards else a, BLOCK):
                    some = batch.slice(at, min(BLOCK, b - at))
                    ids = some.column("query_id").to_numpy()
                    yield best_found([search(s, ids, some.column("vector")) for s in shards], k, -1 if largest else 1)

    found = met.mapInArrow(run, f"query_id long, vec_id long, score {score}")
    order = F.col("score").desc() if largest else F.col("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
