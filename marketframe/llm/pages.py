"""The main text of web pages: markup says where an article stands, its host what is boilerplate.

Parsing keeps the text inside an article, or all text of a page that marks none, and drops
menus, adverts, forms, comments and the like.  The token streams of a host's pages are then
joined into suffix arrays.  Strings that recur on most distinct pages are boilerplate, such
as notices, and lines that they cover go; what fewer pages share stays.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches, stored
from marketframe.llm.suffixes import suffix_array

#: A string is boilerplate if ``n`` of ``N`` distinct pages hold it and ``n / (N + 2)`` reaches this share.
SHARE = 0.75
#: Tokens of a compared string, the marks at both ends of a line included.
STRING = 3
#: Bytes of HTML that one suffix array covers, about; larger hosts are counted in parts of this size.
PART_BYTES = 8 << 20
#: Columns of a part of a host: its pages, and its distinct texts with the words that most of them hold.
PARTS = pa.schema([
    ("host", pa.string()), ("n_texts", pa.int64()), ("page_id", pa.list_(pa.int64())), ("url", pa.list_(pa.string())), ("kinds", pa.list_(pa.string())),
    ("which", pa.list_(pa.int32())), ("texts", pa.binary()), ("frequent", pa.list_(pa.string())),
])

# Quotes only count after an equals sign, and a tag that is never closed ends where the next one starts.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?][^<>]*>", re.S)
#: Elements whose content is no text of the page.
RAW = frozenset("script style template noscript svg iframe textarea title select object canvas math audio video".split())
HEADING = re.compile("h[1-6]")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
ARTICLE = re.compile(r"<article\b", re.I)
CHROME = frozenset("nav header footer aside form menu dialog button".split())
BLOCK = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that end where the next block starts, if nothing closes them.
OPEN_ENDED = frozenset("p li dd dt tr".split())
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words that name a side part in a class, id or role, words that may stand beside them, and words that name content.
SIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs sidebar widget widgets"
    " masthead footer header cookie cookies consent notice notices alert popup modal newsletter subscribe subscription signup share sharing social related"
    " recommended comment comments replies disqus search complementary contentinfo".split()
)
BESIDE = frozenset("site page top bottom main global primary secondary list section area block box bar wrapper container thread links buttons form policy".split())
CONTENT = frozenset("content article entry post story text body".split())


def _is_aside(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is a side part: by its own name, or if all words of a class, id or role say so."""
    if name in CHROME:
        return not (inside and name == "header")
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    names = [n.lower() for m in NAMED.finditer(attributes) for n in next(filter(None, m.groups()), "").split()]
    words = [set(re.split("[-_]+", n)) - {""} for n in names]
    return not any(w & CONTENT for w in words) and any(w & SIDE and w <= SIDE | BESIDE for w in words)


def blocks(page: str) -> tuple[list[str], str, bool]:
    """The text blocks of a page in order, a letter for each (``h`` for headings), and whether an article marks them.

    White space inside a block is one space.  Without an article, all text outside menus and
    the like is returned.  Articles inside comments, teasers and the like are dropped with
    them, and forms with their text, unless these hold more text than the rest: then what looked
    like a side part encloses the whole page.
    """
    found, form = _blocks(page, frozenset(("main",)), CHROME)
    size = sum(map(len, found[0]))
    if form > size:
        found, _ = _blocks(page, frozenset(("main",)), CHROME - {"form"})
        size = sum(map(len, found[0]))
    if not found[2] and ARTICLE.search(page):
        enclosed, _ = _blocks(page, MAIN, CHROME)
        if sum(map(len, enclosed[0])) > size:
            return enclosed
    return found


def _blocks(page: str, reopening: frozenset[str], chrome: frozenset[str]) -> tuple[tuple[list[str], str, bool], int]:
    """As ``blocks``, and the length of what dropped forms hold.

    The elements ``reopening`` end a dropped part that they stand in; of forms, menus and the
    like only ``chrome`` is dropped.
    """
    found: dict[bool, list[tuple[str, str]]] = {True: [], False: []}
    parts: list[str] = []
    inside, dropped, depth, at, form, kind = 0, "", 0, 0, 0, "t"

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found[inside > 0].append((text, kind))
            parts.clear()

    while True:
        tag = TAG.search(page, at)
        upto = tag.start() if tag else len(page)
        if not dropped:
            parts.append(page[at:upto])
        elif dropped == "form":
            form += upto - at
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = tag[1] == "/", tag[2].lower()
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if dropped:
            if name == dropped and name not in OPEN_ENDED:
                depth += -1 if closing else 1
            elif dropped in OPEN_ENDED and (name == dropped or (name in BLOCK and not closing)):
                depth = 0
            elif name in reopening and not inside:
                depth = 0
            if depth:
                continue
            dropped = ""
            if closing:
                continue
        if name in BLOCK:
            end_block()
            kind = "h" if HEADING.fullmatch(name) and not closing else "t"
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if name in MAIN:
            inside = max(0, inside + (-1 if closing else 1))
        elif not closing and name not in VOID and (name in chrome or name not in CHROME) and _is_aside(name, tag[3], inside > 0):
            end_block()
            dropped, depth = name, 1
    end_block()
    marked = bool(found[True])
    return ([t for t, _ in found[marked]], "".join(k for _, k in found[marked]), marked), form


def _least(n_texts: int, of: int) -> float:
    """Fewest holders among ``n_texts`` texts of a host with ``of`` texts that can make a string boilerplate.

    All other texts may hold it too.  With the texts of a whole host, this is the share itself.
    """
    return max(1, SHARE * (of + 2) - (of - n_texts))


def _token_stream(texts: list[list[str]], words: list[str]) -> tuple[list[int], list[int], list[tuple[int, int, int, int]]]:
    """The tokens of ``texts`` end to end, the text of each, and where each line stands: text, line, start, length.

    A word counts as its place in ``words`` from 3 on, 1 starts a line and 2 ends it.  A line
    with any other word is only a gap, 0, as is the end of a text.
    """
    codes_of = {w: code for code, w in enumerate(words, 3)}
    stream, of_text, places = [], [], []
    for number, lines in enumerate(texts):
        begin = len(stream)
        for at, line in enumerate(lines):
            codes = [codes_of.get(w, 0) for w in line.split(" ")]
            if all(codes):
                places.append((number, at, len(stream), len(codes) + 2))
                stream += [1, *codes, 2]
            else:
                stream.append(0)
        stream.append(0)
        of_text += [number] * (len(stream) - begin)
    return stream, of_text, places


def word_holders(texts: list[list[str]]) -> Counter[str]:
    """How many of the distinct ``texts`` hold each word."""
    return Counter(w for lines in texts for w in {w for line in lines for w in line.split(" ")})


def string_holders(texts: list[list[str]], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each string of ``STRING`` tokens in the distinct ``texts``, a row of codes, and how many of them hold it."""
    stream, of_text, places = _token_stream(texts, words)
    if not places:
        return np.empty((0, STRING), np.int64), np.empty(0, np.int64)
    tokens = np.array(stream + [0] * STRING, np.int64)
    order = suffix_array(tokens, STRING)
    same = np.all([tokens[np.minimum(order[1:] + k, len(tokens) - 1)] == tokens[np.minimum(order[:-1] + k, len(tokens) - 1)] for k in range(STRING)], axis=0)
    string = np.empty(len(tokens), np.int64)
    string[order] = np.concatenate([[0], np.cumsum(~same)])
    string = string[: len(stream)]
    holders = np.bincount(np.unique(string * len(texts) + np.array(of_text)) // len(texts))
    windows = np.lib.stride_tricks.sliding_window_view(tokens, STRING)[: len(stream)]
    whole = np.flatnonzero((windows > 0).all(axis=1))
    each, first = np.unique(string[whole], return_index=True)
    return windows[whole[first]], holders[each]


def covered_lines(texts: list[list[str]], words: list[str], strings: set[tuple[int, ...]]) -> set[tuple[int, int]]:
    """The lines, as text and line number, whose every token stands in one of ``strings``."""
    stream, _, places = _token_stream(texts, words)
    covered = bytearray(len(stream))
    for at, string in enumerate(zip(*(stream[k:] for k in range(STRING)))):
        if string in strings:
            covered[at : at + STRING] = b"\1" * STRING
    return {(number, line) for number, line, start, size in places if all(covered[start : start + size])}


def without_boilerplate(
    texts: list[list[str]], exempt: list[str], common: tuple[list[str], set[tuple[int, ...]]] | None = None
) -> list[list[str]]:
    """The lines of each text that strings common to most distinct texts of the host do not cover.

    ``exempt`` has an ``h`` for each line that stays whatever other texts hold.  ``common`` has
    the common words and strings of the host; without it, ``texts`` are the whole host.
    """
    distinct: dict[tuple[str, ...], int] = {}
    which = [distinct.setdefault(tuple(lines), len(distinct)) for lines in texts]
    judged = [list(lines) for lines in distinct]
    if common is None:
        needed = _least(len(judged), len(judged))
        words = [w for w, n in word_holders(judged).items() if n >= needed]
        strings, holders = string_holders(judged, words)
        common = words, set(map(tuple, strings[holders >= needed].tolist()))
    gone = covered_lines(judged, *common)
    return [
        [line for i, (line, kind) in enumerate(zip(lines, kinds)) if kind == "h" or (number, i) not in gone]
        for number, lines, kinds in zip(which, texts, exempt)
    ]


def _packed(texts: list[str]) -> bytes:
    """Texts without empty lines as one compressed value; pages of a host are much alike."""
    return zlib.compress("\n\n".join(texts).encode(), 1)


def _unpacked(packed: bytes) -> list[list[str]]:
    return [t.split("\n") if t else [] for t in zlib.decompress(packed).decode().split("\n\n")]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its blocks joined by line ends, "" if it has none.

    Lines that most distinct pages of a host hold are no main text, headings of articles apart.
    With up to five pages none is common enough.  The pages of a host are dealt to parts by
    their text, and what the parts count is added up, so hosts of any size are judged as a whole.
    A null page counts as empty.  Extra columns are ignored; repeated rows each count, and an
    empty table gives an empty result.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    n_parts = (F.coalesce(F.sum(F.octet_length("html")), F.lit(0)) / PART_BYTES).cast("int") + 1
    sizes = stored(rows.groupBy("host").agg(n_parts.alias("n_parts"), F.count(F.lit(1)).alias("n_pages")))  # its true size spares the pages a shuffle

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            found = [blocks(h or "") for h in batch.column("html").to_pylist()]
            kinds = [k if marked else "t" * len(k) for _, k, marked in found]
            texts = ["\n".join(b).encode() for b, _, _ in found]
            # equal texts meet in one part, so that they count once
            part = [zlib.crc32(t) % n for t, n in zip(texts, batch.column("n_parts").to_pylist())]
            cells = [batch.column(c) for c in ("page_id", "url", "host", "n_pages")]
            # compressed here, texts take less than half the room on their way to their host's part
            made = [pa.array(part, pa.int32()), pa.array([zlib.compress(t, 1) for t in texts], pa.binary()), pa.array(kinds, pa.string())]
            yield pa.RecordBatch.from_arrays([*cells, *made], ["page_id", "url", "host", "n_pages", "part", "text", "kinds"])

    def pack(part: pa.Table) -> pa.Table:
        distinct: dict[bytes, int] = {}
        which = [distinct.setdefault(t, len(distinct)) for t in part.column("text").to_pylist()]
        texts = [zlib.decompress(t).decode() for t in distinct]
        # what reaches the share in a host reaches it in one of its parts
        least = max(SHARE * len(texts), _least(len(texts), part.column("n_pages")[0].as_py()))
        frequent = [w for w, n in word_holders([t.split("\n") if t else [] for t in texts]).items() if n >= least]
        row = {c: part.column(c).to_pylist() for c in ("page_id", "url", "kinds")} | {"which": which, "frequent": frequent}
        return pa.Table.from_pylist([row | {"host": part.column("host")[0].as_py(), "n_texts": len(texts), "texts": _packed(texts)}], PARTS)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            held = word_holders(_unpacked(row["texts"]))
            words = [w for w in row["candidates"] if w in held]
            cells = [pa.array([row["host"]] * len(words), pa.string()), pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())]
            yield pa.RecordBatch.from_arrays(cells, ["host", "word", "holders"])

    def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            strings, holders = string_holders(_unpacked(row["texts"]), row["words"])
            able = holders >= _least(row["n_texts"], row["of"])
            cells = [pa.array([row["host"]] * int(able.sum()), pa.string()), pa.array(strings[able].tolist(), pa.list_(pa.int32())), pa.array(holders[able], pa.int64())]
            yield pa.RecordBatch.from_arrays(cells, ["host", "string", "holders"])

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts = _unpacked(row["texts"])
            common = row["words"] or [], set(map(tuple, row["strings"] or []))
            kept = without_boilerplate([texts[i] for i in row["which"]], row["kinds"], common)
            cells = [pa.array(row["page_id"], pa.int64()), pa.array(row["url"], pa.string()), pa.array(["\n".join(lines) for lines in kept], pa.string())]
            yield pa.RecordBatch.from_arrays(cells, ["page_id", "url", "text"])

    parsed = rows.join(sizes, "host").mapInArrow(parse, "page_id long, url string, host string, n_pages long, part int, text binary, kinds string")
    parts = stored(parsed.groupBy("host", "part").applyInArrow(
        pack, "host string, n_texts long, page_id array<long>, url array<string>, kinds array<string>, which array<int>, texts binary, frequent array<string>"
    ))

    def common(held: DataFrame, name: str) -> DataFrame:
        """Per host, the sorted values of column ``name`` that enough of all its texts hold."""
        summed = held.groupBy("host", name).agg(F.sum("holders").alias("holders")).join(hosts, "host")
        enough = summed.where(F.col("holders") >= SHARE * (F.col("of") + 2))
        return stored(enough.groupBy("host").agg(F.array_sort(F.collect_list(name)).alias(f"{name}s")))

    hosts = parts.groupBy("host").agg(F.sum("n_texts").alias("of"))
    texts = parts.select("host", "n_texts", "texts")
    candidates = stored(parts.select("host", F.explode("frequent").alias("word")).groupBy("host").agg(F.collect_set("word").alias("candidates")))
    words = common(texts.join(candidates, "host").mapInArrow(count_words, "host string, word string, holders long"), "word")
    known = texts.join(hosts, "host").join(words, "host")
    strings = common(known.mapInArrow(count_strings, "host string, string array<int>, holders long"), "string")
    judged = parts.drop("frequent", "n_texts").join(words, "host", "left").join(strings, "host", "left")
    return judged.mapInArrow(prune, "page_id long, url string, text string")
