"""Copied passages against a comparison of all windows."""

import random

from minutebars.llm.relative_lz import parse, remove_copied_passages


def expected(rows, size):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][a:a + size]), i)
    out = []
    for i, w in words.items():
        gone = {b for a in range(len(w) - size + 1) if first[tuple(w[a:a + size])] < i for b in range(a, a + size)}
        out.append((i, len(w), len(gone), b" ".join(x for b, x in enumerate(w) if b not in gone).decode()))
    return sorted(out)


def test_equals_comparison_of_all_windows(make):
    rng = random.Random(11)
    fresh = lambda n: [f"W{rng.randrange(3000)}" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 75, 130, 400)] + [["x"] * 70, ["x", "y"] * 60]
    rows = []
    for i in range(90):
        text = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            text += fresh(rng.choice([0, 1, 30, 90])) + passage[start:start + rng.choice([40, 60, 900])]
        rows.append((i * 5 - 60, rng.choice([" ", "\n", " \t "]).join(text + fresh(rng.randrange(3)))))
    rows += [(900, None), (901, ""), (902, rows[10][1]), (903, rows[10][1].lower()), (904, "x " * 30000), (905, "x " * 60)]
    found = remove_copied_passages(make(rows)).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows, 50)
    assert all(sum(f.length for f in r.factors) == r.n_removed for r in found)


def test_parse_is_greedy_and_covers_every_stretch():
    assert parse([(0, 50, 1), (1, 51, 1), (2, 90, 2), (200, 250, 3)]) == [(0, 51, 1), (51, 39, 2), (200, 50, 3)]
    assert parse([]) == []


def test_odd_tables(make):
    assert remove_copied_passages(make([])).count() == 0
    text = " ".join(map(str, range(60)))
    found = remove_copied_passages(make([(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 60)]
