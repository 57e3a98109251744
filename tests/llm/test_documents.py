"""Corpus operators against brute force, on small texts invented for these tests."""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter

import pytest
import xxhash

from marketframe.llm import mixing, packing, pii, quality, sharding, simhash, substrings, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies int"
LONG = "the quick brown fox jumps over the lazy dog and runs away from all of them "
TEXTS = [
    LONG * 3, LONG * 3 + "x", "short", "", None, LONG * 2 + "another ending for this one " * 40, "a b c", "A B  C", "é" * 60,
    "zz" + "é" * 60, "0123456789" * 9, "word " * 5000, LONG * 3, "mail me.too@mail.example.com or +1 (743) 555-3824, 743 555 3824",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, nulls, a very long text, and columns whose names operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None, "x", 1) for i, t in enumerate(TEXTS, 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_operator_takes_empty_tables_and_null_rows(spark, docs, tokenizer):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    nulls = spark.createDataFrame([(None,) * 7] * 2, SCHEMA)
    for rows, n in ((docs.limit(0), 0), (nulls, 2)):
        assert mixing.mix_report(rows).count() == n
        assert mixing.mix(rows).columns == rows.columns
        assert sharding.shards_by_bytes(rows).count() == n
        assert packing.pack(tokens.pieces(rows, tokenizer)).count() == n
        assert simhash.one_of_each(rows).count() == n
        assert pii.redact(rows).count() == n
        assert substrings.without_repeats(rows).count() == n
        assert quality.score(rows, quality.fit(rows, labels)).where("score = 0.5").count() == n


def test_mix_meets_capped_targets(docs):
    got = mixing.mix_report(docs, most_copies=3).toPandas()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(TEXTS, 1)}
    assert dict(zip(got.doc_id, got["size"])) == sizes
    assert (got.taken <= 3 * got["size"]).all() and (got.target <= 3 * got.source_size + 1e-6).all()
    assert got.drop_duplicates("source_size").target.sum() == pytest.approx(sum(sizes.values()))
    again = mixing.mix_report(docs.repartition(5), most_copies=3).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(got.doc_id, got.taken))
    copies = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert all(copies[r.doc_id] * r["size"] == r.taken for _, r in got.iterrows())


def test_differencing_balances_and_keeps_copies_together(spark):
    sums = sharding.difference([[8], [7], [6], [5], [4]], 2)[1]
    assert sorted(sums) == [14, 16]
    rows = spark.createDataFrame([(i, "x" * (i * 37 % 101 + i % 7)) for i in range(900)], "doc_id long, text string")
    got = sharding.shards_by_bytes(rows, 4, block=100).toPandas()
    per = got.groupby("shard")["size"].sum()
    assert len(got) == 900 and per.max() - per.min() <= 3
    assert got.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_packing_is_whole_and_gapless(docs, tokenizer):
    from tokenizers import Tokenizer

    got = packing.pack(tokens.pieces(docs, tokenizer, most=64), 64).toPandas()
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(TEXTS, 1):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        sums = [zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a : a + 64])) for a in range(0, len(ids), 64)]
        assert list(got[got.doc_id == i].sort_values("piece").ids_crc32) == sums
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert list(g.offset) == list(g.length.cumsum() - g.length) and g.length.sum() <= 64
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 64) + 1


def test_words_that_end_in_several_marks_keep_their_ids(tokenizer):
    from tokenizers import Tokenizer

    texts = [
        "The dogs'. He said \u201cno\u201d. \u00abOui\u00bb, 5\u20ac. and so\u2014. Then <p>end</p>. (it's), don't! x'), '.",
        "plain words, (all) of them... \u0130. \u0958. caf\u00e9. cafe\u0301! \u00b2; <|endoftext|>.",
    ]
    plain = Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, tokens.WordTokenizer(tokenizer).encode_all(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_words_met_again_in_other_texts_keep_their_ids(tokenizer):
    from tokenizers import Tokenizer

    texts = ["", "H\u0331e h\u0331e HE he he. He; \u0130a. i\u0307a", "he\nhe\tHe \u00dcber \u00fcber, <|ENDOFTEXT|> <|endoftext|>", "he.he 12. 12,5 a1. \u4e2d\u6587. he"]
    plain, words = Tokenizer.from_file(tokenizer), tokens.WordTokenizer(tokenizer, most_chars=20)
    for some in (texts[:2], texts[1:], texts[::-1], [""]):
        assert [ids.tolist() for ids in words.encode_all(some)] == [plain.encode(t, add_special_tokens=False).ids for t in some]


def test_encoding_passages_takes_little_memory():
    texts = ["Some plain words, with a mark. " * 100] * 300
    quality.encode(texts[:1])
    tracemalloc.start()
    try:
        quality.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 35 * sum(map(len, texts))
    finally:
        tracemalloc.stop()


def test_simhash_groups_match_all_pairs(docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS, 1)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id for r in simhash.one_of_each(docs).collect()} == set(group.values())


def test_repeated_strings_match_brute_force(docs):
    seen, expected = {}, {}
    for i, text in enumerate(TEXTS, 1):
        raw = (text or "").encode()
        lost = bytearray(len(raw))
        for j in range(len(raw) - 49):
            if seen.setdefault(raw[j : j + 50], i) < i:
                lost[j : j + 50] = b"\1" * 50
        kept = bytes(c for c, gone in zip(raw, lost) if not gone)
        expected[i] = (len(raw), sum(lost), len([s for s in bytes(lost).split(b"\0") if s]), hashlib.sha256(kept).digest())
    got = substrings.without_repeats(docs, block_bytes=8000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in got} == expected


def test_consistent_labels_add_spans():
    # invented personal data
    text = "card 4111111111111111, again 4111.1111.1111.1111, call +1 (743) 555-3824 or 743 555 3824, not 999 555 1234"
    (base, every), (none, none_too) = pii.find_all([text, "room 743 555 3824"], pii.Weights())
    assert [text[s:e] for s, _, e in base] == ["4111111111111111", "+1 (743) 555-3824"]
    assert {text[s:e] for s, _, e in every} - {text[s:e] for s, _, e in base} == {"4111.1111.1111.1111", "743 555 3824"}
    assert none == none_too == []


@pytest.mark.parametrize(("matches", "repeated", "respelt", "clean"), [(1, 0, 1, 0), (0, 0, 1000, 0), (700, 60, 40, 50), (900, 60, 300, 50), (3000, 0, 1, 3000)])
def test_fitted_weights_add_other_spellings_and_no_clean_numbers(spark, matches, repeated, respelt, clean):
    # invented phone numbers
    phone = "call +1 (743) 555-3824"
    texts = [phone] * matches + [f"{phone}, again +1 743 555 3824"] * repeated + [f"{phone} or 743 555 3824"] * respelt + [f"{phone}, order 999 555 1234"] * clean
    weights = pii.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    text = f"{phone} or 743 555 3824, order 999 555 1234, order 999 555 1234, order 999 555 1234, order 999 555 1234"
    ((base, every),) = pii.find_all([text], weights)
    assert [text[s:e] for s, _, e in base] == ["+1 (743) 555-3824"]
    assert [text[s:e] for s, _, e in every] == ["+1 (743) 555-3824", "743 555 3824"]


def test_redaction_leaves_clean_texts_alone(docs):
    got = {r.doc_id: r.text for r in pii.redact(docs, pii.Weights()).collect()}
    assert got[14] == "mail [EMAIL] or [PHONE], [PHONE]"
    assert [got[i] for i in range(1, 14)] == TEXTS[:13]


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score(docs, quality.fit(docs, labels)).join(labels, "doc_id").where(quality.held_out()).toPandas()
    assert ((scored.score >= 0.5) == (scored.quality == 1)).mean() > 0.95
