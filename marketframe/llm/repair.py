"""Repair the structure of conversations by edits of least cost.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn.  The turns are aligned with every feasible length of that pattern by the table of
Wagner and Fischer, kept to the band around its diagonal that a known repair's cost allows
(Ukkonen).  The table is filled from the last turn back, so that tracing it from the first
turn on gives the audit that sorts first among those of least cost.

Edits: keep a turn (K, costs 0), change its role (R, 2), delete it (D, 3), insert an empty one
(I, 2).  Blank and repeated turns must go; keeping a truncated one costs 1 more.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches, stored, text_or_empty
from marketframe.llm.turns import fingerprint, runs, tie_order

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
NEVER = 1 << 40
SPACE = " \t\n\x0b\f\r"
#: Turns that one table covers.
CHUNK = 512
#: A repair of the turns from some point on, as cost and audit, by what it has still to produce.
Rest = dict[str, tuple[int, str]]


def _table(codes: str, odd: int) -> tuple[list[np.ndarray], list[np.ndarray], list[int]]:
    """Costs and first edits for each turn and number of turns still to produce, with each row's first column.

    ``odd`` is 1 if an assistant turn comes right after ``codes``, else 0.
    """
    n = len(codes)
    left = np.cumsum([c != "x" for c in reversed(codes)] or [0])[::-1].tolist() + [0]
    known, expected = 4, "u"
    for c in codes:
        if c != "x":
            known += c.isupper() + (INSERT if c.lower() != expected else 0)
            if c.lower() in "ua":
                expected = "a" if c.lower() == "u" else "u"
            else:
                expected = "a" if expected == "u" else "u"
    below, above = known // DELETE + 1, known // INSERT + 1
    first = [max(0, k - below) for k in left]
    q = np.arange(above + 1)
    costs, edits = [INSERT * q], [np.where(q > 0, ord("I"), ord(" ")).astype(np.uint8)]
    for i in range(n - 1, -1, -1):
        a, c = first[i], codes[i]
        q = np.arange(a, left[i] + above + 1)
        after = np.full(len(q) + 1, NEVER)
        shift = first[i + 1] - (a - 1)  # ``after`` starts at column a - 1
        part = costs[-1][max(0, -shift) :][: len(after) - max(0, shift)]
        after[max(0, shift) : max(0, shift) + len(part)] = part
        gone = after[1:] + DELETE
        fits = np.where((q + odd) % 2 == 0, c.lower() == "u", c.lower() == "a")
        kept = np.full(len(q), NEVER) if c == "x" else after[:-1] + np.where(fits, 0, REROLE) + c.isupper() * TRUNCATED
        best = np.minimum(gone, kept)
        best = np.minimum.accumulate(best - INSERT * q) + INSERT * q
        inserted = np.concatenate([[False], best[1:] == best[:-1] + INSERT])
        letter = np.where(best == gone, ord("D"), np.where(inserted, ord("I"), np.where(fits, ord("K"), ord("R"))))
        costs.append(best)
        edits.append(letter.astype(np.uint8))
    return costs[::-1], edits[::-1], first


def _trace(edits: list[np.ndarray], first: list[int], i: int, q: int) -> str:
    audit = []
    while i < len(edits) - 1 or q:
        letter = chr(edits[i][q - first[i]])
        audit.append(letter)
        i += letter != "I"
        q -= letter != "D"
    return "".join(audit)


def _before(codes: str, rest: Rest) -> Rest:
    """Put ``codes`` before turns whose best repairs are known, for every way to go on.

    The ways: ``none`` produces nothing more, ``pairs`` whole pairs, ``answer`` starts with an
    assistant turn, ``system`` with the system turn.
    """
    found: dict[str, list[tuple[int, str]]] = {"none": [], "pairs": [], "answer": [], "system": []}
    if "system" in rest:
        cost, audit = rest["system"]
        found["system"].append((cost + DELETE * len(codes), "D" * len(codes) + audit))
    for way in ("none", "pairs", "answer"):
        if way not in rest:
            continue
        cost, audit = rest[way]
        odd = int(way == "answer")
        costs, edits, first = _table(codes, odd)

        def best(i: int, parity: int, least: int) -> tuple[int, list[int]]:
            """The least cost from turn ``i`` on, and the lengths that reach it."""
            q = np.arange(first[i], first[i] + len(costs[i]))
            value = np.where(((q + odd) % 2 == parity) & (q >= least), costs[i], NEVER)
            low = int(value.min(initial=NEVER))
            return low, q[value == low].tolist() if low < NEVER else []

        if way == "none":
            found["none"].append((cost + DELETE * len(codes), "D" * len(codes) + audit))
        pair = 2 if way == "none" else 0
        for name, parity, least in (("pairs", 0, pair), ("answer", 1, 0)):
            low, lengths = best(0, parity, least)
            found[name] += [(cost + low, _trace(edits, first, 0, q) + audit) for q in lengths]
        starts = []
        for i in [i for i, c in enumerate(codes) if c in "sS"]:
            low, lengths = best(i + 1, 0, pair)
            starts += [(DELETE * i + codes[i].isupper() * TRUNCATED + low, i, q) for q in lengths]
        low = min(starts, default=(0,))[0]
        found["system"] += [(cost + low, "D" * i + "K" + _trace(edits, first, i + 1, q) + audit) for c, i, q in starts if c == low]
    return {way: min(options) for way, options in found.items() if options}


@functools.lru_cache(maxsize=1 << 13)
def repair(codes: str, chunk: int = CHUNK) -> tuple[int, str]:
    """Least cost and audit for turns given by code.

    A code is the role's initial (``u``, ``a``, ``s``, else ``o``), a capital if the turn is
    truncated, or ``x`` if it must go.  Long conversations are aligned in chunks from the last
    to the first.
    """
    rest: Rest = {"none": (0, "")}
    for at in range((len(codes) - 1) // chunk * chunk, -1, -chunk) if codes else ():
        rest = _before(codes[at : at + chunk], rest)
    return min(rest[way] for way in ("none", "pairs", "system") if way in rest)


def _examined(rows: pa.RecordBatch | pa.Table) -> dict:
    """Faults, cost and audit of one conversation."""
    seen, codes, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    initials = rows.column("initial").to_pylist()
    for initial, last, *key in zip(initials, *(rows.column(c).to_pylist() for c in ("last", "k1", "k2"))):
        fault = "blank" if not last else "duplicate" if tuple(key) in seen else "truncated" if last not in ".!?" else None
        seen.add(tuple(key))
        if fault:
            counts[fault] += 1
        code = initial if initial in ("u", "a", "s") else "o"
        codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    turns = [t for t in rows.column("turn").to_pylist() if t is not None]
    cost, audit = repair("".join(codes))
    return counts | {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
    }


AUDIT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def audits(turns: DataFrame) -> DataFrame:
    """Examine each conversation of ``turns (conv_id, turn, role, text)`` and find its cheapest repair.

    Returns per conversation: ``gaps`` in the turn numbers, rows whose first fault is to be
    ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated`` (does not end
    in a full stop, exclamation or question mark), ``illegal`` pairs of neighbouring roles, and
    ``cost`` and ``audit`` of the repair: one letter per edit, the first in ASCII order of those of
    least cost.

    Turns count in order of ``turn``, null first, and rows of one turn by role and text.  Null
    roles and texts count as empty.  Repeated rows are duplicates.  Rows without a ``conv_id``
    form one conversation; an empty table gives an empty result.  Only short codes of a
    conversation's turns meet in one task, never its texts.
    """
    last = F.right(F.rtrim(text_or_empty(), F.lit(SPACE)), F.lit(1))
    rows = _ordered(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.left(text_or_empty("role"), F.lit(1)).alias("initial"),
        last.alias("last"), *fingerprint(text_or_empty("role"), text_or_empty()), F.struct(*tie_order()).alias("tie"),
    )).drop("tie")

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for (conv,), parts in runs(batches, "conv_id"):
            found.append({"conv_id": conv} | _examined(pa.Table.from_batches(parts)))
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, AUDIT)
                found = []
        yield pa.RecordBatch.from_pylist(found, AUDIT)

    return rows.mapInArrow(examine, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _ordered(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "tie")


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Apply the audits ``found`` to ``turns``.

    Returns the turns of every repaired conversation: ``conv_id, place`` (from 0), ``edit``, ``role``
    and ``text``.  A conversation's turns stand together and in order within a partition.  They
    are edited as a stream that starts with the audit, so a conversation may be longer than memory.
    """
    none = F.lit(None)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.struct(*tie_order()).alias("tie"),
        text_or_empty("role").alias("role"), text_or_empty().alias("text"), none.cast("string").alias("audit"),
    )
    heads = found.select("conv_id", none.cast("long").alias("turn"), none.cast(rows.schema["tie"].dataType).alias("tie"), none.cast("string").alias("role"), none.cast("string").alias("text"), "audit")
    stream = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "tie")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv,), parts in runs(small_batches(batches, "text"), "conv_id"):
            steps, place, expected = iter(()), 0, "user"
            for part in parts:
                out = []
                for role, text, audit in zip(*(part.column(c).to_pylist() for c in ("role", "text", "audit"))):
                    if audit is not None:
                        # the inserts before the first turn, then each turn's edit with the inserts after it
                        steps = iter(re.findall("^I*|[^I]I*", audit))
                    for edit in next(steps):
                        if edit != "D":
                            row = {"role": role if edit == "K" else expected, "text": "" if edit == "I" else text}
                            out.append({"conv_id": conv, "place": place, "edit": edit} | row)
                            place, expected = place + 1, "assistant" if row["role"][:1] == "u" else "user"
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return stream.select("conv_id", "role", "text", "audit").mapInArrow(edit, "conv_id long, place long, edit string, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and the turns of the repaired ones."""
    found = stored(audits(turns))
    return found, repaired(turns, found)
