"""Prefix tries and repairs of conversations against brute force, on invented chat turns."""

import functools
import hashlib
import random
from collections import Counter, defaultdict

import pytest

from marketframe.llm import prefixes, repair, turns

SCHEMA = "conv_id long, turn long, role string, text string, depth int, k1 string, place int"


def rows_of(spark, conversations):
    """Invented turns; the last columns have names that the operators use themselves."""
    rows = [(c, t, role, text, 9, "x", 9) for c, turn_rows in conversations.items() for t, role, text in turn_rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(5)
    found = {}
    for c in range(60):
        shared = found[r.randrange(c)][: r.randrange(12)] if c and c % 4 else []
        found[c] = shared + [(len(shared) + i, r.choice(["user", "assistant", "system", None]), r.choice(["Hi.", "Yes", "", None, "é!"])) for i in range(r.randrange(1, 9))]
    found[60] = [(t, "user", f"turn {t}") for t in range(100)]
    found[61] = found[60][:70] + [(None, "system", "first"), (80, "user", "a"), (80, "user", "b"), (80, "user", "a")]
    found[62] = [(5000 * t, "user", f"turn {t}") for t in range(90)]
    return found


def in_order(turn_rows):
    return [(role or "", text or "") for _, _, role, text in sorted((t is not None, t or 0, r or "", x or "") for t, r, x in turn_rows)]


def trie(sequences):
    members, children = defaultdict(list), Counter()
    for c in sorted(sequences):
        for d in range(len(sequences[c]) + 1):
            members[sequences[c][:d]].append(c)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in ids if len(sequences[c]) == len(node)) for node, ids in members.items()}
    return {
        (ids[0], len(node)): (members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, ids in members.items()
    }


@pytest.mark.parametrize("band", [3, 16, 200])
def test_trie_matches_brute_force(spark, conversations, band):
    without_turns = spark.createDataFrame([(99,), (5,), (None,)], "conv_id long")
    got = prefixes.prefix_nodes(rows_of(spark, conversations), without_turns, band=band).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == trie({c: tuple(in_order(t)) for c, t in conversations.items()} | {99: ()})


def test_trie_of_no_conversations_is_empty(spark, conversations):
    assert prefixes.prefix_nodes(rows_of(spark, conversations).limit(0)).count() == 0


def plain_repair(codes):
    """Search every edit in every state of the grammar."""

    @functools.cache
    def go(i, state, inserted):
        options = [(0, "")] if i == len(codes) and state in ("start", "assistant") else []
        following = "assistant" if state == "user" else "user"

        def then(cost, letter, rest):
            if rest:
                options.append((cost + rest[0], letter + rest[1]))

        if inserted < 3:
            then(2, "I", go(i, following, inserted + 1))
        if i < len(codes):
            then(3, "D", go(i + 1, state, 0))
            code = codes[i].lower()
            if code != "x":
                fits = code == following[0]
                then(codes[i].isupper() + (0 if fits else 2), "K" if fits else "R", go(i + 1, following, 0))
            if code == "s" and state == "start":
                then(codes[i].isupper(), "K", go(i + 1, "system", 0))
        return min(options, default=None)

    return go(0, "start", 0)


def test_repairs_match_a_plain_search():
    r = random.Random(4)
    for _ in range(1500):
        codes = "".join(r.choice("uuuaaasoUASOxx") for _ in range(r.randrange(12)))
        assert repair.repair(codes) == repair.repair(codes, chunk=3) == plain_repair(codes), codes


def coded(sequence):
    seen, codes, faults = set(), "", Counter()
    for role, text in sequence:
        last = text.strip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        code = role[:1] if role[:1] in ("u", "a", "s") else "o"
        codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
    return codes, faults


def test_repaired_conversations_follow_the_pattern(spark, conversations):
    table = rows_of(spark, conversations)
    audits, repaired = repair.repair_conversations(table)
    audits = {r.conv_id: r for r in audits.collect()}
    out = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        out[r.conv_id].append(r)
    for c, turn_rows in conversations.items():
        codes, faults = coded(in_order(turn_rows))
        got = audits[c]
        assert (got.cost, got.audit) == plain_repair(codes)
        assert [got.blank, got.duplicate, got.truncated] == [faults[f] for f in ("blank", "duplicate", "truncated")]
        roles = "".join(r.role[0] for r in out[c])
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
        assert "".join(r.edit for r in out[c]) == got.audit.replace("D", "")
        kept = iter(in_order(turn_rows))
        texts = [next(kept)[1] if e != "I" else "" for e in got.audit]
        assert [r.text for r in out[c]] == [t for t, e in zip(texts, got.audit) if e != "D"]
    lines = repaired.selectExpr("conv_id", "concat(role, ':', text) line")
    sums = {r.conv_id: r.sha256 for r in turns.digests(lines, ["conv_id"], "line", "\n").collect()}
    assert sums == {c: hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in rows).encode()).hexdigest() for c, rows in out.items() if rows}


def test_repair_of_no_conversations_is_empty(spark, conversations):
    audits, repaired = repair.repair_conversations(rows_of(spark, conversations).limit(0))
    assert audits.count() == repaired.count() == 0
