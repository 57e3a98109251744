"""The pipeline from documents to sequences, on invented documents."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

TEXTS = ["A plain story about a ship and its crew. " * 3, "", None, "word " * 3000, "Write to me.too@mail.example.com about the garden fence today. " * 2]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, TEXTS[i % 5] and f"{TEXTS[i % 5]} {i * 7919} {i}", f"s{i % 2}", "x", i) for i in range(40)]
    spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string, copy string, ids int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_sequences_rebuild_the_documents(spark, folder):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    copies, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        copies[r.doc_id, r.copy].append(r)
        sequences[r.sequence_id].append(r)
    assert len(copies) == 43
    for (doc_id, _), pieces in copies.items():
        assert sum((r.ids for r in sorted(pieces, key=lambda r: r.piece)), []) == texts[doc_id]
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(len(r.ids) for r in held[:i]) for i in range(len(held))]


def test_run_leaves_only_its_result(spark, folder):
    steps = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/steps"
    before = set(os.listdir(steps)) if os.path.isdir(steps) else set()
    result = corpus_pipeline.run(spark, folder)
    assert result.where(F.size("ids") != F.col("length")).count() == 0 < result.count()
    assert len(set(os.listdir(steps)) - before) == 1


def test_stages_take_odd_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        out = stage(spark, docs, folder)
        assert out.count() > 0 and (stage is corpus_pipeline.pack_sequences or out.columns == docs.columns)
