"""Benchmark matches against a table of edit distances."""

import random

from minutebars.llm.contamination import benchmark_matches, fold, least_edits, without_benchmark


def table_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != t)))
    return min(row)


def changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text[at:at + 1] = rng.choice(["", "q", "qz"])
    return "".join(text)


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(500):
        pattern = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randrange(60))) + changed(rng, pattern, rng.randrange(9))
        found = least_edits(pattern, text, 10)
        expected = table_distance(pattern, text)
        assert (found[0] if found else None) == (expected if expected <= 10 else None)


def test_equals_distance_to_every_document(make, spark):
    rng = random.Random(8)
    line = lambda n: " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(n))
    items = [(i, line(rng.choice([8, 20, 50]))) for i in range(12)]
    docs = []
    for i in range(80):
        parts = [changed(rng, rng.choice(items)[1], rng.choice([0, 1, 3, 9, 16])) for _ in range(rng.randrange(3))]
        docs.append((i, f"{line(10)}. " + f"\n{line(9)}! ".join(parts).upper() + line(5)))
    expected = set()
    for i, text in docs:
        for j, item in items:
            distance = table_distance(fold(item), fold(text))
            if len(fold(item)) < 40:
                expected |= {(i, j, 0, True)} if f" {fold(item)} " in f" {fold(text)} " else set()
            elif distance <= int(0.05 * len(fold(item))):
                expected.add((i, j, distance, False))
    docs += [(900, None), (901, ""), (None, items[0][1])]
    benchmark = spark.createDataFrame(items + [(50, None), (51, "?!"), (None, "x" * 50)], "item_id long, text string")
    assert {tuple(r) for r in benchmark_matches(make(docs), benchmark).collect()} == expected and len(expected) > 20
    left = {r.doc_id for r in without_benchmark(make(docs), benchmark).collect()}
    assert left == {i for i, _ in docs} - {i for i, *_ in expected}
    assert benchmark_matches(make([]), benchmark).count() == 0
    assert benchmark_matches(make(docs), benchmark.limit(0)).count() == 0


def test_documents_that_begin_inside_an_item(make, spark):
    rng = random.Random(3)
    item = " ".join("".join(rng.choices("etaoinshr", k=4)) for _ in range(20))
    docs = [(cut, item[cut:] + " and more") for cut in range(8)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    most = int(0.05 * len(item))
    expected = {(i, 1, table_distance(item, fold(text)), False) for i, text in docs}
    assert {tuple(r) for r in benchmark_matches(make(docs), benchmark).collect()} == {x for x in expected if x[2] <= most}
    assert most == 4


def test_short_items_count_word_for_word(make, spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "an apple")], "item_id long, text string")
    docs = make([(1, "Quiz: what is  the capital -- of France"), (2, "what is the capital of Francesca"), (3, "An apple"),
                 (4, "than apple"), (5, "what was the capital of france"), (6, "pan apples. An apple, an apple")])
    assert {tuple(r) for r in benchmark_matches(docs, benchmark).collect()} == {(1, 1, 0, True), (3, 2, 0, True), (6, 2, 0, True)}
    assert without_benchmark(docs, benchmark).count() == 6
