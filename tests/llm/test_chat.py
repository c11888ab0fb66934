"""Branches of reply trees against a walk in plain Python, and texts read back from what was written."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from minutebars.llm.chat import format_branches, replies_in_order, trained_texts, turns_of

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
# Made-up texts that hold the marks of the written form, with and without backslashes.
TEXTS = ["", "hello", None, "</turn>", "\n</turn>\n", "\\</turn> \\\\<turn user>\n", "a\\", "\n", "<turn user>\nx\n</turn>\n", "é €\t"]


def read_back(found):
    return found.select("tree_id", "leaf_id", "branch_rank", "score", turns_of(F.col("formatted")).alias("turns"),
                        trained_texts(F.col("formatted"), F.col("loss")).alias("trained"), "formatted").collect()


def walked(rows):
    """All branches of every tree, the best first."""
    trees = defaultdict(dict)
    for tree, message, parent, role, text, score in rows:
        trees[tree][message] = (parent, role or "", text or "", score)
    for tree, messages in trees.items():
        answered = {m[0] for m in messages.values()}
        found = []
        for leaf in messages:
            at, path = leaf, []
            while at in messages and leaf not in answered and len(path) <= len(messages):
                path.append(messages[at])
                at = messages[at][0]
            scores = [p[3] for p in path if p[3] is not None]
            if path and len(path) <= len(messages):
                mean = sum(scores) / len(scores) if scores else None
                found.append((mean is None, -(mean or 0), leaf, [(p[1], p[2]) for p in reversed(path)]))
        yield tree, [(leaf, turns) for _, _, leaf, turns in sorted(found)]


def test_branches_match_a_walk(spark):
    rng = random.Random(4)
    rows = []
    for tree in (1, 2, 3, None):
        for message in range(1, 60):
            parent = rng.choice([None, 999]) if message < 4 else rng.randrange(max(1, message - 6), message)
            rows.append((tree, message, parent, rng.choice(["user", "assistant", None, "a> b\n"]), rng.choice(TEXTS),
                         rng.choice([None, 0.0, 1.0, 2.0])))
    rows += [(8, 1, 2, "user", "round", 1.0), (8, 2, 1, "user", "and round", 1.0), (8, 3, 2, "user", "out", 1.0), (9, 5, None, "user", "alone", None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = defaultdict(list)
    for r in sorted(read_back(format_branches(table, branches=None)), key=lambda r: r.branch_rank):
        found[r.tree_id].append((r.leaf_id, [tuple(t) for t in r.turns]))
        assert r.trained == [t.text for t in r.turns if t.role == "assistant"]
    expected = {tree: paths for tree, paths in walked(rows) if paths}
    assert found == expected
    best = {r.tree_id: r.leaf_id for r in read_back(format_branches(table))}
    assert best == {tree: paths[0][0] for tree, paths in expected.items()}


def test_plain_conversations_come_back_whole(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", TEXTS[(c + t) % len(TEXTS)]) for c in range(12) for t in range(c)]
    rows += [(50, None, "user", "b"), (50, 0, None, "c"), (50, 0, None, "c"), (None, 1, "user", "lost"), (60, 3, "user", "x" * 100000)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.tree_id: [tuple(t) for t in r.turns] for r in read_back(format_branches(replies_in_order(table)))}
    expected = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] is not None, r[1] or 0)):
        expected[conv].append((role or "", text or ""))
    assert found == expected


def test_empty_table(spark):
    assert format_branches(spark.createDataFrame([], SCHEMA)).count() == 0
