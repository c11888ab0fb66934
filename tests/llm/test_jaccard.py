"""Similarity groups against a comparison of all pairs."""

import random

from minutebars.llm import jaccard
from minutebars.llm.jaccard import similar_groups


def shingles(text, size=5):
    words = [w.lower() for w in (text or "").split()]
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return sorted((i, len(s), label[i]) for i, s in sets)


def test_equals_comparison_of_all_pairs(make):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    line = "a line that very many of these documents have in common at their start".split()
    rows = []
    for group in range(25):
        base = rng.choices(words, k=rng.choice([3, 5, 6, 40, 120, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 3, " ".join((line if group % 2 else []) + text)))
    rows += [(5000, rows[0][1].upper()), (5001, ""), (5002, None), (5003, " \n\t "), (5004, "one"), (5005, "ONE"),
             (5006, "x " * 30000), (-4, "x " * 40000)]
    result = similar_groups(make(rows), ranges=3).collect()
    assert sorted(map(tuple, result)) == expected(rows)


def test_odd_tables(make, spark):
    assert similar_groups(make([])).count() == 0
    rows = spark.createDataFrame([(1, "a b c", "x", 1, 2), (1, "a b c", "x", 1, 2), (None, "a b c", None, None, None)],
                                 "doc_id long, text string, digest string, size int, component int")
    assert sorted(map(tuple, similar_groups(rows).collect())) == [(1, 1, 1), (1, 1, 1)]


def test_links_inside_groups_are_counted(make, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(900)]
    rows = []
    for _ in range(6):
        text = rng.choices(words, k=60)
        for _ in range(rng.choice([1, 3, 30])):
            # Each text changes the one before, so the ends of a chain do not link.
            text[rng.randrange(60)] = rng.choice(words)
            rows += [(len(rows) + i, " ".join(text)) for i in range(rng.choice([1, 1, 2]))]
    base = rng.choices(words, k=60)
    rows += [(7000, " ".join(base)), (7000, " ".join(base[1:])), (7001, "one"), (7002, "ONE"), (7003, ""), (7004, None)]
    sets = [shingles(text) for _, text in rows]
    links = [sum(i != j and bool(a) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    found = similar_groups(make(rows), count_links=True).collect()
    assert sorted((r.doc_id, r.n_shingles, r.n_links) for r in found) == sorted(
        (i, len(s), n) for (i, _), s, n in zip(rows, sets, links))
    sizes = {r.component_id: sum(x.component_id == r.component_id for x in found) for r in found}
    assert any(0 < r.n_links < sizes[r.component_id] - 1 for r in found)
