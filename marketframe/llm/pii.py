"""Personal data in texts: patterns, made consistent by a skip-chain random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A
number or address that no pattern accepts may still be one of them, written another way
elsewhere in the same document.  Each such candidate and each pattern match is a node of
a conditional random field.  Neighbouring nodes share a chain potential; nodes that spell
the same number or address share a skip potential, however far apart they are.  Loopy
message passing then settles one label for each node, and candidates labelled as personal
data add their spans to those of the patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
SPELT = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9.-]+", re.I)
SPANS = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find: ``start, kind, end``, by start and then kind."""
    out = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, 0, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits_of(m[0])) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def spelling(text: str) -> str:
    """What different ways to write one number or address have in common."""
    if "@" in text or "at)" in text.lower() or "at]" in text.lower():
        return re.sub(r" ?[\[(]at[\])] ?", "@", text, flags=re.I).lower().rstrip(".")
    return digits_of(text)[-9:]


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Numbers and spelt-out addresses apart from every pattern match.

    Only a document with a match has any: without one no label could spread.
    """
    if not base:
        return []
    found = [m.span() for m in NUMBER.finditer(text)]
    if "at)" in text or "at]" in text:
        found += [m.span() for m in SPELT.finditer(text)]
    out, k, reach = [], 0, 0
    for start, end in sorted(found):
        while k < len(base) and base[k][0] < end:
            reach = max(reach, base[k][2])
            k += 1
        if reach <= start:
            out.append((start, end))
            reach = end
    return out


@dataclass(frozen=True)
class Weights:
    """Log-potentials of a node: none, for a pattern match, for equal neighbours in the chain, for equal twins."""

    bias: float = -4.0
    match: float = 8.0
    chain: float = 0.0
    skip: float = 8.0


@dataclass
class Field:
    """The nodes of many documents and the links between them."""

    kind: np.ndarray  # of the pattern match, or -1
    chain: np.ndarray  # pairs of neighbours
    skip: np.ndarray  # pairs of twins: each node and the first match that spells the same


def build_field(docs: list[list[tuple[int, str]]]) -> Field:
    """``docs`` lists the nodes of each document as ``kind, spelling``.

    Numbers that only repeat each other are not linked: none of them has a label to pass on.
    """
    kinds, chain, skip = [], [], []
    for nodes in docs:
        first = len(kinds)
        hub: dict[str, int] = {}
        for i, (kind, spelt) in enumerate(nodes, first):
            if kind >= 0:
                hub.setdefault(spelt, i)
            kinds.append(kind)
            if i > first:
                chain.append((i - 1, i))
        skip += [(hub[spelt], i) for i, (_, spelt) in enumerate(nodes, first) if hub.get(spelt, i) != i]
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Field(np.array(kinds, np.int64), pairs(chain), pairs(skip))


def label_nodes(field: Field, weights: Weights, rounds: int = 8) -> np.ndarray:
    """The likeliest kind of each node, or -1, by loopy sum-product messages."""
    n, labels = len(field.kind), len(KINDS) + 1
    own = np.zeros((n, labels))
    own[:, :-1] = weights.bias
    seen = np.flatnonzero(field.kind >= 0)
    own[seen, field.kind[seen]] += weights.match
    links = np.concatenate([field.chain, field.skip])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    strength = np.tile(np.repeat([weights.chain, weights.skip], [len(field.chain), len(field.skip)]), 2)
    back = np.roll(np.arange(len(source)), len(links))
    gain = np.expm1(strength)[:, None] * (np.arange(labels) < len(KINDS))  # agreeing on "none" earns nothing
    message = np.zeros((len(source), labels))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, message)
        sent = belief[source] - message[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        message = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
        message -= message.max(axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, message)
    best = belief.argmax(axis=1)
    return np.where(best == len(KINDS), -1, best)


def find_all(texts: list[str], weights: Weights) -> list[tuple[list, list]]:
    """Pattern spans and all spans of each text."""
    bases = [base_spans(t) for t in texts]
    extra = [candidates(t, b) for t, b in zip(texts, bases)]
    with_extra = [i for i, e in enumerate(extra) if e]
    spans = [sorted([(s, e, k) for s, k, e in bases[i]] + [(s, e, -1) for s, e in extra[i]]) for i in with_extra]
    every = list(bases)
    if with_extra:
        field = build_field([[(k, spelling(texts[i][s:e])) for s, e, k in nodes] for i, nodes in zip(with_extra, spans)])
        found = iter(label_nodes(field, weights))
        for i, nodes in zip(with_extra, spans):
            added = [(s, int(label), e) for (s, e, k), label in zip(nodes, found) if k < 0 <= label]
            every[i] = sorted(bases[i] + added)
    return list(zip(bases, every))


def fit_weights(x: np.ndarray, y: np.ndarray, n: np.ndarray, steps: int = 300) -> Weights:
    """Logistic regression of labels ``y`` on rows ``x`` (one, match, chain, skip) that occur ``n`` times.

    What is drawn to the defaults is the bias and what it leaves of a match or a twin.  So a
    bias learnt from many clean numbers does not outweigh twins of which the sample has few.
    """
    levels = np.array([[1, 0, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0], [1, 0, 0, 1]], float)
    w = np.array([Weights.bias, Weights.match, Weights.chain, Weights.skip])
    prior = levels @ w

    def loss(w: np.ndarray) -> float:
        return n @ (np.logaddexp(0, x @ w) - y * (x @ w)) + ((levels @ w - prior) ** 2).sum() / 2

    for _ in range(steps):
        p = np.exp(-np.logaddexp(0, -x @ w))
        slope = x.T @ (n * (p - y)) + levels.T @ (levels @ w - prior)
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + levels.T @ levels, slope)
        now, size = loss(w), 1.0
        while size > 1e-9 and loss(w - size * step) > now - size * (slope @ step) / 4:
            size /= 2
        if size <= 1e-9 or slope @ step < 1e-12:
            break
        w = w - size * step
    return Weights(*map(float, w))


def fit(docs: DataFrame, sample: int = 20_000, steps: int = 300) -> Weights:
    """Learn the potentials by pseudo-likelihood from about ``sample`` documents.

    Pattern matches are the labels.  To learn what twins are worth, every second match
    that has a twin hides its own pattern.  Other spellings of a match have no known label
    and are left out.  The weights are drawn to the defaults, which also serve when the
    sample holds no personal data.
    """
    total = docs.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, sample / max(total, 1)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            docs = []
            for text in batch.column("text").to_pylist():
                base = base_spans(text)
                nodes = sorted([(s, e, k) for s, k, e in base] + [(s, e, -1) for s, e in candidates(text, base)])
                docs.append([(k, spelling(text[s:e])) for s, e, k in nodes])
            field = build_field(docs)
            if not len(field.kind):
                continue
            near, twin = np.zeros((2, len(field.kind), len(KINDS)))
            for into, pairs in ((near, field.chain), (twin, field.skip)):
                for a, b in ((0, 1), (1, 0)):
                    labelled = pairs[field.kind[pairs[:, a]] >= 0]
                    np.add.at(into, (labelled[:, b], field.kind[labelled[:, a]]), 1)
            kinds = np.arange(len(KINDS))
            label = (field.kind[:, None] == kinds).ravel()
            hidden = (twin.sum(axis=1) > 0) & (np.arange(len(field.kind)) % 2 == 0)
            match = label & ~np.repeat(hidden, len(KINDS))
            known = np.repeat((field.kind >= 0) | (twin.sum(axis=1) == 0), len(KINDS))
            rows = np.stack([match, np.minimum(near, 1).ravel(), np.minimum(twin, 1).ravel(), label]).astype(np.int8)
            patterns, n = np.unique(rows[:, known], axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, patterns), pa.array(n)], ["match", "chain", "skip", "label", "n"])

    sampled = docs.where(part & F.col("text").isNotNull()).select("text")
    counts = sampled.mapInArrow(features, "match byte, chain byte, skip byte, label byte, n long").groupBy("match", "chain", "skip", "label").agg(F.sum("n").alias("n"))
    rows = np.array([tuple(r) for r in counts.collect()], float).reshape(-1, 5)  # at most 16 rows
    return fit_weights(np.column_stack([np.ones(len(rows)), rows[:, :3]]), rows[:, 3], rows[:, 4], steps)


def _spelt(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def personal_data(docs: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Per document: pattern matches by kind, their digest, and all spans found.

    Spans read ``kind:start:end`` in code points, by start and then kind.  A null text
    counts as empty and has none.  An empty table gives an empty result.
    """
    weights = weights or fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = []
            for base, every in find_all([t or "" for t in batch.column("text").to_pylist()], weights):
                n = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
                rows.append((*n, hashlib.sha256(_spelt(base).encode()).hexdigest(), _spelt(every)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], [f.split()[0] for f in SPANS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPANS)


def redact(docs: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets; other columns unchanged.

    ``n_chars``, where present, follows the new text.  Null texts stay null.
    """
    weights = weights or fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").to_pylist()
            out = []
            for text, (_, every) in zip(texts, find_all([t or "" for t in texts], weights)):
                parts, done = [], 0
                for start, kind, end in every:
                    if start >= done:
                        parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if every else text)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(out, batch.column("text").type))

    done = docs.mapInArrow(run, docs.schema)
    return done.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
