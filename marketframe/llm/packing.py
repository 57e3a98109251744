"""Pack pieces of text into as few fixed-size sequences as possible.

A grouping genetic algorithm works on blocks of bounded size.  Crossover takes
whole well-filled bins from one parent, removes the bins of the other that hold the
same pieces, and puts the pieces this displaces where they fit best.  Each block is
evolved on several islands at once; between epochs every island sends its elite to
the next one.  Bins that are still not full enough go back into new, fewer blocks, so
that the loose ends of all blocks are packed together.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import stored

ISLANDS, POPULATION, GENERATIONS, EPOCHS, BLOCK = 3, 6, 24, 2, 1500
ROUNDS = 3
#: Bins filled to this share stay as they are when others are packed anew.
WELL_FILLED = 0.995


def best_fit(bins: list[list[int]], items: list[int], size: list[int], capacity: int) -> list[list[int]]:
    """Put each item into the fullest bin that still has room; open a new one if none has."""
    room = sorted((capacity - sum(size[i] for i in b), at) for at, b in enumerate(bins))
    for i in items:
        k = bisect_left(room, (size[i], -1))
        if k < len(room):
            left, at = room.pop(k)
            bins[at].append(i)
        else:
            left, at = capacity, len(bins)
            bins.append([i])
        if left > size[i]:
            insort(room, (left - size[i], at))
    return bins


def fitness(bins: list[list[int]], size: list[int], capacity: int) -> float:
    """Fewer bins first; among equals, the one whose free room is least spread out."""
    return -len(bins) + sum((sum(size[i] for i in b) / capacity) ** 2 for b in bins) / (len(bins) + 1)


def crossover(a: list[list[int]], b: list[list[int]], size: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    full = [x for x in b if sum(size[i] for i in x) >= WELL_FILLED * capacity]
    injected = [list(x) for x in rng.sample(full, (len(full) + 1) // 2)]
    taken = {i for x in injected for i in x}
    kept, displaced = injected, []
    for x in a:
        if taken.isdisjoint(x):
            kept.append(list(x))
        else:
            displaced += [i for i in x if i not in taken]
    # the emptiest bins of the child are taken apart as well, so that they can close up
    kept.sort(key=lambda x: -sum(size[i] for i in x))
    for x in kept[max(0, len(kept) - rng.randint(1, 12)) :]:
        displaced += x
        x.clear()
    displaced.sort(key=lambda i: (-size[i], i))
    return best_fit([x for x in kept if x], displaced, size, capacity)


def evolve(size: list[int], capacity: int, seed: int, elites: list[list[list[int]]]) -> list[list[int]]:
    """The best packing found from ``elites`` and randomised best-fit packings."""
    rng = random.Random(seed)
    population = [[list(b) for b in e] for e in elites]
    while len(population) < POPULATION:
        noise = 0.0 if not population else rng.choice((0.02, 0.1, 0.3))
        order = sorted(range(len(size)), key=lambda i: -size[i] * (1 + noise * rng.random()))
        population.append(best_fit([], order, size, capacity))
    scored = [(fitness(x, size, capacity), x) for x in population]
    least = -(-sum(size) // capacity)
    for _ in range(GENERATIONS):
        scored.sort(key=lambda x: -x[0])
        if len(scored[0][1]) <= least:
            break
        a, b = rng.sample(scored[: max(2, POPULATION // 2 + 1)], 2)
        child = crossover(a[1], b[1], size, capacity, rng)
        scored[-1] = (fitness(child, size, capacity), child)
    return max(scored, key=lambda x: x[0])[1]


def _bins(labels: list[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(labels, default=-1) + 1)]
    for i, b in enumerate(labels):
        bins[b].append(i)
    return bins


def _pack_blocks(items: DataFrame, capacity: int, block: int) -> DataFrame:
    """Pack ``row, length`` in blocks: ``row, length, block, bin, offset, filled``."""
    n_blocks = max(1, -(-items.count() // block))
    blocks = stored(
        items.groupBy(F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "row"))).alias("items"))
        .select("block", "items.row", "items.length")
    )
    state = blocks.select("block", "length", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):

        def run(batches: Iterator[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                out = []
                for r in pdf.itertuples():
                    size = [int(x) for x in r.length]
                    best = evolve(size, capacity, hash((int(r.block), int(r.island), epoch)), [_bins([int(x) for x in e]) for e in r.elites])
                    labels = [0] * len(size)
                    for b, members in enumerate(best):
                        for i in members:
                            labels[i] = b
                    out.append((r.block, r.island, fitness(best, size, capacity), labels))
                yield pd.DataFrame(out, columns=["block", "island", "fitness", "bins"])

        spread = state.repartition(F.col("block"), F.col("island"))
        done = stored(spread.mapInPandas(run, "block long, island int, fitness double, bins array<int>"))
        if epoch + 1 < EPOCHS:
            home_and_next = F.explode(F.array(F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island")
            elites = done.select("block", home_and_next, "bins").groupBy("block", "island").agg(F.sort_array(F.collect_list("bins")).alias("elites"))
            state = blocks.select("block", "length").join(elites, "block")
    best = done.groupBy("block").agg(F.max_by("bins", F.struct("fitness", "island")).alias("bins"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                out = []
                for b, members in enumerate(_bins([int(x) for x in r.bins])):
                    offset, filled = 0, sum(int(r.length[i]) for i in members)
                    for i in members:
                        out.append((r.row[i], r.length[i], r.block, b, offset, filled))
                        offset += int(r.length[i])
                yield pd.DataFrame(out, columns=["row", "length", "block", "bin", "offset", "filled"])

    return blocks.join(best, "block").mapInPandas(place, "row long, length long, block long, bin int, offset long, filled long")


def pack(pieces: DataFrame, capacity: int = 2048, block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that hold a ``length`` of 1 to ``capacity``.

    Every row is placed, repeated rows each on their own; a sequence has no gaps.
    Rows that fill a sequence alone are not searched over.  An empty table stays empty.
    """
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()))
    alone = rows.where(F.col("length") >= capacity).select("row", (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, placed = rows.where(F.col("length") < capacity).select("row", "length"), [alone]
    for turn in range(ROUNDS):
        packed = stored(_pack_blocks(left, capacity, block))
        last = turn + 1 == ROUNDS
        done = packed if last else packed.where(F.col("filled") >= WELL_FILLED * capacity)
        number = F.lit(turn).cast("long") * (1 << 58) + F.col("block") * (1 << 20) + F.col("bin")
        placed.append(done.select("row", number.alias("sequence_id"), "offset"))
        left = packed.where(F.col("filled") < WELL_FILLED * capacity).select("row", "length")
    every = placed[0]
    for more in placed[1:]:
        every = every.unionByName(more)
    return rows.join(every, "row").drop("row")
