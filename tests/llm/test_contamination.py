"""Benchmark passages against a search of all windows, on invented texts."""

import random
import re

import pytest

from marketframe.llm import contamination

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    word = ["a", "B", "c3", "é", "Don't", "x-y", "“q”", "zz"]
    items = [(f"i{i}", " ".join(r.choice(word) for _ in range(r.choice([0, 2, 5, 9])))) for i in range(30)]
    items += [("i1", items[1][1]), (None, "c3 c3 c3 c3"), ("null", None), (10, "é é"), (9, "É É")]
    docs = [" ".join(r.choice(word) + r.choice(["", ",", "\n\n"]) for _ in range(r.randrange(60))) for _ in range(80)]
    docs += [None, "", "...", docs[0], "word " * 20000 + items[3][1].upper()]
    return docs, [(None if i is None else str(i), t) for i, t in items]


def expected(text, items, window):
    def words(t):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(WORD, t or "")]

    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            part = w[at : at + window]
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found |= {item} - {None}
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("most_bytes", [1 << 20, 100])
def test_passages_match_brute_force(spark, texts, most_bytes):
    docs, items = texts
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], "doc_id long, text string, items string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = contamination.find_benchmark_passages(table, benchmark, window=4, most_bytes=most_bytes).collect()
    assert len(got) == len(docs)
    for r in got:
        n, hit, found = expected(docs[r.doc_id], items, 4)
        assert (r.n_words, r["items"]) == (n, found)
        assert {i for s in r.spans for i in range(s.first_word, s.last_word + 1)} == hit
        places = [m.span() for m in re.finditer(WORD, docs[r.doc_id] or "")]
        assert all((s.start, s.end) == (places[s.first_word][0], places[s.last_word][1]) for s in r.spans)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([(1, "a b c"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.spans for r in contamination.find_benchmark_passages(docs, benchmark).collect()] == [[], []]
    assert contamination.find_benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
