"""Mix sources to target weights with hash-threshold histograms.

Every document has a fixed hash.  A source takes all its documents as often as
its target allows, and one extra copy of those whose hash lies below a cut.  The
cut comes from nested histograms: words are summed by source and hash bucket, the
bucket in which the budget runs out is the only one looked at in finer buckets,
and so on until it holds one document.  Nothing is sorted and no group of rows
meets in one task, so a source may hold any share of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import WORD, stored, text_or_empty

HASH_BITS, LEVEL_BITS, SALTS = 60, 12, 16


def _source_key(source: str) -> Column:
    """A key that is never null and sorts by code point, null last."""
    return F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))


def _hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - HASH_BITS)


def sized(docs: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """One narrow row per document: its id, source key, hash and number of words."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        _source_key(source).alias("_key"),
        _hash(id_col).alias("_hash"),
        F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long").alias("size"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Words that each source should give: ``_key, source_size, target``.

    The sources, by code point, take the weights in turn and share all words in
    that proportion.  A target stops at ``most_copies`` times its source's size; what
    is over goes to the others by weight until no target is above that.
    """
    totals = stored(
        sizes.groupBy("_key").agg(F.sum("size").alias("source_size"))
        .repartitionByRange("_key").sortWithinPartitions("_key")
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    turn = F.pmod(rank, F.lit(len(weights))).cast("int")
    weighed = stored(
        totals.join(parts, "_part").select(
            "_key", "source_size",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("_weight"),
            (F.col("source_size") * float(most_copies)).alias("_most"),
        )
    )
    level, capped = None, -1
    while True:
        full = F.lit(False) if level is None else F.col("_most") <= F.col("_weight") * level
        row = weighed.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, F.col("_most")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if row["capped"] == capped or not row["open"]:
            break
        level, capped = (row["total"] - row["fixed"]) / row["open"], row["capped"]
    return weighed.select("_key", "source_size", F.least("_most", F.col("_weight") * (level or 0.0)).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies and hash cut of each source: ``_key, source_size, target, _copies, _cut``."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(
        targets.withColumn("_copies", whole.cast("int"))
        .withColumn("_need", F.col("target") - F.col("_copies") * F.col("source_size"))
        .withColumn("_cut", F.lit(1 << HASH_BITS))
    )
    left, shift = sizes.select("_key", "_hash", "size"), HASH_BITS
    while shift > 0:
        shift -= LEVEL_BITS
        buckets = left.groupBy("_key", F.shiftright("_hash", shift).alias("_bucket")).agg(
            F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_n")
        )
        upto = F.sum("_words").over(Window.partitionBy("_key").orderBy("_bucket"))
        edge = (
            buckets.withColumn("_upto", upto)
            .join(state.select("_key", "_need"), "_key")
            .where(F.col("_upto") >= F.col("_need"))
            .groupBy("_key")
            .agg(F.min(F.struct("_bucket", "_upto", "_words", "_n")).alias("_edge"))
        )
        need = F.col("_need") - (F.col("_edge._upto") - F.col("_edge._words"))
        over = (need > F.col("_edge._words") / 2).cast("long")  # the nearer side of the last bucket
        state = stored(
            state.join(edge, "_key", "left").select(
                "_key", "source_size", "target", "_copies",
                F.coalesce(need, F.col("_need")).alias("_need"),
                F.coalesce(F.shiftleft(F.col("_edge._bucket") + over, shift), F.col("_cut")).alias("_cut"),
                F.col("_edge._bucket").alias("_bucket"), F.col("_edge._n").alias("_n"),
            )
        )
        if (state.agg(F.max("_n")).first()[0] or 0) <= 1:
            break
        left = left.withColumn("_bucket", F.shiftright("_hash", shift)).join(state.select("_key", "_bucket"), ["_key", "_bucket"]).drop("_bucket")
    return state.select("_key", "source_size", "target", "_copies", "_cut")


def with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that hold ``_key`` and ``_hash``.

    The rows of a source are dealt over ``SALTS`` keys, should the join need a shuffle.
    """
    salted = cuts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    extra = (F.col("_hash") < F.col("_cut")).cast("int")
    return (
        rows.withColumn("_salt", F.pmod("_hash", F.lit(SALTS)).cast("int"))
        .join(salted, ["_key", "_salt"])
        .withColumn("copies", F.col("_copies") + F.when(F.col("target") > 0, extra).otherwise(0))
        .drop("_key", "_salt", "_hash", "_copies", "_cut")
    )


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken`` (words, repeats counted).

    A null text has size 0; a null source is a source of its own, the last one.
    Rows that share an id are taken or left together.  Extra columns are ignored and
    an empty table gives an empty result.
    """
    sizes = stored(sized(docs))
    cuts = thresholds(sizes, source_targets(sizes, weights, most_copies))
    out = with_copies(sizes, cuts)
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.least("copies", F.lit(most_copies))).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, columns unchanged."""
    sizes = stored(sized(docs))
    cuts = thresholds(sizes, source_targets(sizes, weights, most_copies))
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), _source_key("source").alias("_key"), _hash("doc_id").alias("_hash"))
    copies = F.least("copies", F.lit(most_copies))
    taken = with_copies(keyed, cuts).where(copies > 0)
    return taken.select("_doc", F.explode(F.array_repeat(F.lit(1), copies)).alias("_one")).select("_doc.*")
