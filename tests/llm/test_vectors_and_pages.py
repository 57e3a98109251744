"""Vector searches against brute force, suffix arrays and page texts, on invented rows."""

import time
from collections import Counter

import numpy as np
import pytest

from marketframe.llm import hnsw, impact_search, pages
from marketframe.llm.suffixes import shares_prefix, suffix_array
from marketframe.llm.vectors import search_shards


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(3)
    x = np.round(r.normal(size=(3000, 12)), 3)
    x[500:900] = x[100]  # many copies of a query
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(10000, None), (10100, [0.0] * 12), (10200, [float("nan")] * 12), (10300, [None] * 12), (None, [1.0] * 12)]
    return spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")


def test_inner_products_are_exact(table, vectors):
    whole = np.vstack([np.floor(vectors * 1024).astype(np.int64), np.zeros((1, 12), np.int64)])
    ids = np.append(np.arange(len(vectors)), 10100)
    got = impact_search.top_products(table).toPandas()
    assert set(got.query_id) == {*range(0, 3000, 100), 10100}
    for q, g in got.groupby("query_id"):
        score = whole @ whole[ids == q][0]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:10]
        g = g.sort_values("rank")
        assert list(g.vec_id) == list(ids[best]) and list(g.score) == list(score[best])


def test_nearest_vectors_have_high_recall(table, vectors):
    got = hnsw.nearest(table).toPandas()
    assert set(got.query_id) == set(range(0, 3000, 100))
    hits = 0
    for q, g in got.groupby("query_id"):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(far)), far)) if i != q][:10]
        hits += len(set(best) & set(g.vec_id))
        assert np.allclose(g.score, far[g.vec_id], rtol=1e-12)
    assert hits >= 0.95 * 300


def test_far_groups_are_reached():
    r = np.random.default_rng(5)
    near = [r.normal(size=16) * 5 + r.normal(size=(60, 16)) * 0.1 for _ in range(32)]
    x = np.vstack([g + 100 * (i // 8) for i, g in enumerate(near)])
    found = hnsw.search_graph(x, *hnsw.build_graph(x), x[::20])[:, :10]
    best = np.argsort(((x[::20, None] - x) ** 2).sum(-1), axis=1)[:, :10]
    hits = [len({*a} & {*b}) for a, b in zip(found.tolist(), best.tolist())]
    assert np.mean(hits) >= 9.5 and min(hits) >= 8


def test_queries_meet_every_shard_of_their_dimensions(spark):
    r = np.random.default_rng(6)
    rows = [(i, r.integers(-9, 9, 3 + i % 2).astype(float).tolist()) for i in range(900)]
    vectors = impact_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1)
    index = impact_search.build_index(vectors, shard=20)
    queries = vectors.where("vec_id < 4").withColumnRenamed("vec_id", "query_id")

    def products(shard, ids, asked):
        found = [(q, i, sum(a * b for a, b in zip(v, w))) for q, v in zip(ids, asked.to_pylist()) for i, w in zip(*shard)]
        return tuple(np.array(c) for c in zip(*found))

    def load(row):
        ids = row["ids"].as_py()
        return ids, np.frombuffer(row["vectors"].as_py(), np.int64).reshape(len(ids), -1).tolist()

    got = search_shards(index, queries, load, products, "long", 5, largest=True).collect()
    for q in range(4):
        every = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows if len(v) == len(rows[q][1]))
        assert [(-g.score, g.vec_id) for g in sorted(got, key=lambda g: g["rank"]) if g.query_id == q] == every[:5]


def test_searches_take_an_empty_table(table):
    assert hnsw.nearest(table.limit(0)).count() == impact_search.top_products(table.limit(0)).count() == 0


def test_suffix_array_sorts_suffixes():
    r = np.random.default_rng(0)
    for symbols in (1, 2, 60):
        text = r.integers(0, symbols + 1, 2000)
        text[1000:1500] = text[:500]
        order, raw = suffix_array(text, 60), bytes(text.tolist())
        heads = [raw[i : i + 50] for i in order]
        assert sorted(order) == list(range(2000)) and heads == sorted(heads)
        assert shares_prefix(text, order, 20)[1:].tolist() == [a[:20].ljust(20, b"\0") == b[:20].ljust(20, b"\0") for a, b in zip(heads, heads[1:])]


PAGE = """<header>Top</header><div class="sidebar"><p>side<p>more</div><article><h1>Title &amp; x</h1><p class="ad">buy<p>One
 two<br>three &lt;b&gt;<ul><li>a<li>b</ul><div id="comments"><div>c</div></div><script>var t="</p>"</script><p>a < b</article><footer>f"""


def lines(page):
    found, _, marked = pages.blocks(page)
    return found, marked


def test_article_blocks():
    assert lines(PAGE) == (["Title & x", "One two three <b>", "a", "b", "a < b"], True)
    assert lines("<nav>x</nav><p>hello <i>w</i>orld</p>tail") == (["hello world", "tail"], False)


def test_class_words_do_not_drop_article_text():
    names = ["class='entry-content no-sidebar'", 'class="long-form"', "id='market-share'", "class='entry-header'", "class='content sidebar-right'"]
    page = "".join(f"<div {name}>{i}</div>" for i, name in enumerate(names))
    for whole, marked in ((page, False), (f"<article>{page}</article>", True)):
        assert lines(whole) == ([*"01234"], marked)
    assert lines("<p>x</p><div class='comments-list'>c</div><div class='ad'>a</div><div id='site-footer'>f</div>") == (["x"], False)


def test_page_wide_forms_and_odd_quotes():
    assert lines("<form><p>A whole page in a form</p></form>") == (["A whole page in a form"], False)
    assert lines("<p>A story of some length</p><form>Subscribe</form>") == (["A story of some length"], False)
    assert lines("<p><img alt=it's>It isn't lost</p><p title='a > b'>x</p>") == (["It isn't lost", "x"], False)


@pytest.mark.parametrize("part", ["<a ", '<p class="x ', "<div x='", "<p <b"])
def test_long_pages_with_unclosed_tags_are_quick(part):
    started = time.time()
    pages.blocks(part * (1_000_000 // len(part)))
    assert time.time() - started < 5


def test_articles_in_side_parts_are_no_main_text():
    side = "<section class='comments'><article>nice</article><article>well said</article></section>"
    assert lines(f"{side}<article><p>Story</article>{side}") == (["Story"], True)
    assert lines(f"<p>A story without a mark of its own</p>{side}") == (["A story without a mark of its own"], False)
    assert lines("<form id='all'><p>x</p><article><p>Story</article></form>") == (["Story"], True)


def texts_of(spark, rows):
    return {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int, part string")).collect()}


def page(i, html, host="h"):
    return i, f"http://{host}.example.com/{i}", html, 1, "x"


def test_notices_go_and_headings_and_shared_sentences_stay(spark):
    notice, shared, heading = "<p>Read our newsletter</p>", "<p>As reported before</p>", "<h2>How it came about</h2>"
    rows = [page(i, f"<article><p>Story {i}</p>{heading}{shared * (i < 5)}{notice}</article>") for i in range(12)]
    rows += [page(20 + i, f"<article><p>Story {i}</p>{notice}</article>", "small") for i in range(2)]
    expected = {i: f"Story {i}\nHow it came about" + "\nAs reported before" * (i < 5) for i in range(12)}
    assert texts_of(spark, rows) == expected | {20 + i: f"Story {i}\nRead our newsletter" for i in range(2)}


def test_two_pages_with_one_story_keep_it(spark):
    rows = [page(0, "<p>A story that two pages tell</p>"), page(1, "<p>A story that two pages tell</p><p>And more</p>"), page(2, None), page(3, "", "x")]
    assert texts_of(spark, rows) == {0: "A story that two pages tell", 1: "A story that two pages tell\nAnd more", 2: "", 3: ""}
    assert texts_of(spark, rows[:0]) == {}


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    menu = "<div>Home</div><div>News and weather</div><div>About this site and its makers</div>"
    rows = [page(i, f"{menu}<p>Story {'abcdefgh'[i] * 9}</p>") for i in range(8)] + [(8, None, None, 1, None), page(9, PAGE, "y")]
    assert texts_of(spark, rows) == {i: f"Story {'abcdefgh'[i] * 9}" for i in range(8)} | {8: "", 9: "Title & x\nOne two three <b>\na\nb\na < b"}


@pytest.mark.parametrize("part_bytes", [8 << 20, 9000])
def test_large_hosts_lose_the_same_lines_in_parts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(pages, "PART_BYTES", part_bytes)
    r = np.random.default_rng(5)
    stories = [" ".join("".join(r.choice(list("abcdefghijklmnop"), 6)) for _ in range(12)) for _ in range(1200)]
    often, seldom = "Our offices are closed on public holidays", "A sentence that a third of all pages share"
    html = [f"<p>{s}</p>" + f"<p>{often}</p>" * (i % 20 > 0) + f"<p>{seldom}</p>" * (i % 3 == 0) for i, s in enumerate(stories)]
    got = texts_of(spark, [page(i, h) for i, h in enumerate(html)] + [page(2000, html[1])])
    assert got == {i: s + f"\n{seldom}" * (i % 3 == 0) for i, s in enumerate(stories)} | {2000: stories[1]}


@pytest.mark.parametrize("part_bytes", [8 << 20, 2000])
def test_hosts_are_judged_as_a_whole_whatever_their_size(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(pages, "PART_BYTES", part_bytes)
    often, seldom = "<p>Open all week</p>", "<p>Closed on most days</p>"
    # 300 distinct texts need 227 holders, and pages of equal text count once
    rows = [page(i, f"<p>Story {i}</p>{often * (i < 227)}{seldom * (i >= 74)}") for i in range(300)]
    rows += [page(1000 + i, f"<p class=x{i}>Story 299</p>{seldom}") for i in range(40)] + [(None, "http://h.example.com/x", None, 1, None)]
    expected = {i: f"Story {i}" + "\nClosed on most days" * (i >= 74) for i in range(300)}
    assert texts_of(spark, rows[:-1]) == expected | {1000 + i: expected[299] for i in range(40)}
    assert texts_of(spark, rows[-1:]) == {None: ""}


def test_boilerplate_matches_brute_force():
    r = np.random.default_rng(6)
    for _ in range(40):
        common = [" ".join(r.choice(list("abcd"), int(n))) for n in r.integers(1, 5, 5)]
        texts = [[c for c in common if r.random() < 0.85] + [" ".join(r.choice(list("abcdefgh"), 3))] for _ in range(12)]
        needed = pages.SHARE * (len(set(map(tuple, texts))) + 2)
        held = Counter(w for t in set(map(tuple, texts)) for w in {w for line in t for w in line.split(" ")})

        def stream(t):
            """Tokens with their lines; a line with a rare word is a gap that no string spans."""
            rare = [any(held[w] < needed for w in line.split(" ")) for line in t]
            return [(i, x) for i, line in enumerate(t) for x in ([None] if rare[i] else ["<", *line.split(" "), ">"])]

        def strings(t):
            tokens = [x for _, x in stream(t)]
            return [(i, tuple(tokens[i : i + 3])) for i in range(len(tokens) - 2) if None not in tokens[i : i + 3]]

        common_strings = Counter(g for t in set(map(tuple, texts)) for g in {g for _, g in strings(t)})
        expected = []
        for t in texts:
            hit = {j for i, g in strings(t) if common_strings[g] >= needed for j in range(i, i + 3)}
            bare = {i for j, (i, _) in enumerate(stream(t)) if j not in hit}
            expected.append([line for i, line in enumerate(t) if i in bare])
        assert pages.without_boilerplate(texts, ["t" * len(t) for t in texts]) == expected
