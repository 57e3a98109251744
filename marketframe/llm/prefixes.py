"""Count shared beginnings of conversations in a prefix trie.

A node of the trie is a distinct sequence of first turns; its members are the conversations that
start with it.  Sums over a node's subtree come from a rollup by bands of depth: inside a band
of ``band`` levels every node hands its value to its ancestors there, and the band's roots,
which now hold what lies below them in the band, form a smaller tree that is rolled up the same
way.  The finished totals of the roots then go to the ancestors in the band above.  A node so
never meets more than ``band`` ancestors at once, and the number of steps grows with the
logarithm of the depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import stored, text_or_empty
from marketframe.llm.turns import BLOCK, digests, fingerprint, placed, tie_order

BAND = 16
#: Conversation ids whose list is joined in one task.
IDS = 1 << 14
NODE = ["k1", "k2"]


def _paths(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth from 1, with the node that its first turns lead to.

    A node's key combines the fingerprints of its turns and their places, so that it comes from
    a running sum that is cut into blocks, whatever the length of the conversation.
    """
    rows = placed(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.struct(*tie_order()).alias("tie"),
        *fingerprint(text_or_empty("role"), text_or_empty()), F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    ))
    own = [F.xxhash64("place", *NODE, F.lit(seed)) for seed in (1, 2)]
    rows = rows.select("conv_id", F.col("place").alias("depth"), F.expr(f"place div {BLOCK}").alias("_block"), "n_bytes", own[0].alias("o1"), own[1].alias("o2"))
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "_block").agg(F.bit_xor("o1").alias("o1"), F.bit_xor("o2").alias("o2"))
    shifts = blocks.select("conv_id", "_block", F.bit_xor("o1").over(before).alias("s1"), F.bit_xor("o2").over(before).alias("s2")).where("s1 is not null")
    upto = Window.partitionBy("conv_id", "_block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def key(i: int) -> Column:
        return F.col(f"r{i}").bitwiseXOR(F.coalesce(f"s{i}", F.lit(0)))

    return (
        rows.withColumn("r1", F.bit_xor("o1").over(upto)).withColumn("r2", F.bit_xor("o2").over(upto))
        .join(shifts, ["conv_id", "_block"], "left")
        .select("conv_id", "depth", "n_bytes", key(1).alias("k1"), key(2).alias("k2"), key(1).bitwiseXOR(F.col("o1")).alias("p1"), key(2).bitwiseXOR(F.col("o2")).alias("p2"))
    )


def _subtree_sums(paths: DataFrame, nodes: DataFrame, values: list[str], step: int, deepest: int, band: int) -> DataFrame:
    """Sum ``values`` of ``nodes`` over each node's subtree, itself included: ``k1, k2, *values``.

    ``paths (conv_id, depth, k1, k2)`` holds every ``step``-th level of all conversations, and
    ``nodes`` each node once with the conversation that stands for it.
    """
    within = Window.partitionBy("conv_id", "_band")
    key = F.struct(*NODE)
    marked = paths.join(nodes.select("conv_id", "depth", *values), ["conv_id", "depth"], "left").withColumn("_band", F.expr(f"depth div {band * step}"))
    upto = within.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def summed(rows: DataFrame, ancestors: Column) -> DataFrame:
        spread = rows.select(F.explode(ancestors).alias("up"), *values)
        return spread.groupBy("up").agg(*[F.sum(v).alias(v) for v in values]).select("up.*", *values)

    inside = stored(summed(marked.withColumn("_up", F.collect_list(key).over(upto)).where(f"{values[0]} is not null"), F.col("_up")))
    if deepest < band * step:
        return inside
    roots = F.expr(f"depth % {band * step} = 0")
    upper = stored(nodes.where(roots).select("conv_id", "depth", *NODE).join(inside, NODE))
    totals = _subtree_sums(paths.where(roots), upper, values, band * step, deepest, band)
    # a finished root joins the band above it, as the last row there
    ends = upper.drop(*values).join(totals, NODE).where("depth > 0").withColumn("_band", F.expr(f"depth div {band * step} - 1"))
    above = marked.select("conv_id", "depth", "_band", *NODE, *[F.lit(None).cast("long").alias(v) for v in values])
    joined = above.unionByName(ends).withColumn("_up", F.collect_list(key).over(within.orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)))
    added = summed(joined.where(f"{values[0]} is not null"), F.col("_up"))
    return inside.unionByName(added).groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """The prefix trie of ``turns (conv_id, turn, role, text)``, one row per node.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs`` members, ``n_children``, ``n_leaves`` and ``saved_bytes`` of the subtree, and
    ``ends_sha256``.  Saved bytes are what storing each shared turn once saves: every node counts
    its last text's UTF-8 bytes once per member but the first.  The digest covers the ids of the
    members that end at the node, in ascending order and joined by commas.

    Turns count in order of ``turn``, null first, and rows of one turn by role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty.  ``conversations
    (conv_id)`` may list conversations without turns, which belong to the root alone.  Rows
    without a ``conv_id`` are left out.  Without any conversation the result is empty.
    """
    turns = turns.where("conv_id is not null")
    ids = turns.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select("conv_id").unionByName(turns.select("conv_id"))
    zero = F.lit(0).cast("long")
    top = ids.select(F.col("conv_id").cast("long")).distinct().select("conv_id", zero.alias("depth"), zero.alias("n_bytes"), zero.alias("k1"), zero.alias("k2"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"))
    paths = stored(_paths(turns).unionByName(top))
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
        F.count(F.lit(1)).alias("n_convs"), F.first("n_bytes").alias("n_bytes"),
    )
    nodes = stored(nodes)
    children = nodes.where("p1 is not null").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    own = nodes.select("conv_id", "depth", *NODE, F.expr("cast(n_children = 0 as long)").alias("n_leaves"), F.expr("(n_convs - 1) * n_bytes").alias("saved_bytes"))
    sums = _subtree_sums(paths.select("conv_id", "depth", *NODE), own, ["n_leaves", "saved_bytes"], 1, deepest, band)
    parents = nodes.where("n_children > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, NODE).join(parents, ["p1", "p2"], "left").join(_ends(paths), NODE, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node.

    Ids are joined in blocks first, so that a node where very many end streams a few long pieces.
    """
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("last.*", "conv_id")
    joined = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = last.groupBy(*NODE, F.expr(f"floor(conv_id / {IDS})").alias("_block")).agg(joined.alias("ids"))
    return digests(pieces.repartition(*NODE).sortWithinPartitions(*NODE, "_block"), NODE, "ids", ",")
