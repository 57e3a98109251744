"""Corpus jobs: each takes ``(spark, data_dir)`` and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import contamination, hnsw, impact_search, mixing, packing, pages, pii, quality, sharding, simhash, substrings, tokens
from marketframe.llm.common import table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, packed into few sequences."""
    return packing.pack(tokens.pieces(table(spark, data_dir, "documents"), tokenizer_path()))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    placed = sharding.shards_by_bytes(table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, cards and phone numbers in every document.

    The counts and the digest cover what the patterns find; ``spans`` also has what
    consistent labelling adds.
    """
    return pii.personal_data(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score(docs, quality.fit(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return hnsw.nearest(table(spark, data_dir, "embeddings"), every=100, k=10)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth embedding."""
    return impact_search.top_products(table(spark, data_dir, "embeddings"), every=100, k=10)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once strings of 50 bytes that earlier documents hold are gone."""
    left = substrings.without_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.main_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of every document repeat ten words of a benchmark item, and which items those are."""
    found = contamination.find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last_word - s.first_word + 1)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans",
    )
