"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, as ``(spark, docs, data_dir)``,
and returns a DataFrame.  All but the last return the columns of ``docs``.  ``run`` writes
each stage's result to the shared checkpoint folder and reads it back for the next one; what
the stages before the last wrote is removed once nothing reads it any more.

Null texts count as empty in every stage.  Repeated rows are judged alike: one of them stays
after the near-duplicate stage.  Extra columns are carried up to the last stage.  Without
documents every stage returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm import mixing, packing, pii, quality, simhash, tokens
from marketframe.llm.common import step_folder, steps_removed, table
from marketframe.llm.queries import tokenizer_path
from marketframe.session import discard


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(docs, table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.one_of_each(docs, shingle=3, radius=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, cards and phone numbers by their kind."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target weights of its source ask for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every document and pack the pieces into sequences of 2048 tokens.

    A row is a piece of a document with its token ids: ``sequence_id`` and ``offset`` say where it
    stands, ``doc_id``, ``copy`` and ``piece`` what it is.
    """
    return packing.pack(tokens.pieces(docs, tokenizer_path(), with_ids=True))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir`` and return the packed pieces."""
    docs, before = table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        path = step_folder(spark)
        with steps_removed(spark):
            result = stage(spark, docs, data_dir)
            result.write.parquet(path)
        if before:
            discard(spark, before)
        docs, before = spark.read.schema(result.schema).parquet(path), path
    return docs
