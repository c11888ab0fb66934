"""Repairs against a search of all cheap edits in plain Python."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from minutebars.llm import structure
from minutebars.llm.structure import digests, repair

SCHEMA = "conv_id long, turn int, role string, text string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def first_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Cost, edits and lines of the cheapest repair, taking ways by cost and then by edits."""
    faults = first_faults(rows)
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        for name in ("user", "assistant"):
            if name[0] in NEXT[last]:
                heapq.heappush(waiting, (cost + 3, audit + "I", at, name[0], (*lines, f"{name}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, last, lines))
            if faults[at] in (None, "truncated"):
                extra = 3 * (faults[at] == "truncated")
                if role[:1] and role[0] in NEXT[last]:
                    heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    if name[0] in NEXT[last]:
                        heapq.heappush(waiting, (cost + extra + 3, audit + "R", at + 1, name[0], (*lines, f"{name}:{text}")))


def expected(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", hashlib.sha256((text or "").encode()).hexdigest(), text or ""))
    for conv, found in convs.items():
        found.sort()
        turns = [r[1] for r in found if r[0]]
        lines = [(r[2], r[4]) for r in found]
        faults = first_faults(lines)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(lines, lines[1:])]
        cost, audit, text = cheapest(lines)
        yield (conv, max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
               sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def check(spark, rows):
    report, turns = repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    hashes = {r.conv_id: r.sha256 for r in digests(turns).collect()}
    found = [(*r, hashes.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)


def damaged(rng, conv, length):
    """Made-up turns, many of them damaged."""
    texts = ["Yes.", "No!", "So?", "Cut", "", " \n", "One. ", "Two two", "."]
    for turn in range(length):
        role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
        text = rng.choice(texts) if rng.random() < 0.3 else f"Turn {turn}."
        if rng.random() < 0.9:
            yield conv, rng.choice([turn] * 9 + [None]), role, text if rng.random() < 0.95 else None


@pytest.mark.parametrize("segment_rows", [structure.SEGMENT_ROWS, 4])
def test_matches_a_search(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(structure, "SEGMENT_ROWS", segment_rows)
    rng = random.Random(8)
    rows = [row for conv in range(150) for row in damaged(rng, conv, rng.randrange(1, 12))]
    rows += damaged(rng, None, 9)
    rows += damaged(rng, 900, 300)
    rows += [(901, None, None, None), (902, 1, "system", "Alone."), (903, 1, "user", "Hi."), (903, 1, "user", "Hi."), (904, 5, "assistant", "x" * 50000)]
    check(spark, rows)


def test_empty_table(spark):
    report, turns = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == digests(turns).count() == 0
