"""Groups of equal texts against a dictionary of whole texts."""

import hashlib
import random
from collections import defaultdict

from minutebars.llm.copies import equal_texts


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_equals_grouping_by_whole_text(make):
    rng = random.Random(3)
    long = "".join(rng.choices("abc é", k=90000))
    texts = [None, "", " ", "a", "a", "A", "ab" * 40, "ab" * 40 + "x", "ab" * 40 + "y", "ab" * 40 + "y", long, long,
             long[:-1] + "z", long[:70] + "z" + long[71:], long[:70] + "z" + long[71:], "same"] + ["same"] * 30
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = sorted((i, sha(t), max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in rows)
    assert sorted(map(tuple, equal_texts(make(rows)).collect())) == expected


def test_repeated_ids_and_clashing_columns(make, spark):
    assert equal_texts(make([])).count() == 0
    rows = spark.createDataFrame([(1, "a", 5, "x"), (1, "a", 5, "x"), (2, "b", None, None), (None, "b", 1, "y")],
                                 "doc_id long, text string, row int, start string")
    found = sorted(map(tuple, equal_texts(rows).collect()))
    assert found == [(1, sha("a"), 1, 2, False), (1, sha("a"), 1, 2, True), (2, sha("b"), 2, 1, True)]


def test_one_id_with_several_texts(make):
    long = "x" * 3000
    rows = [(1, long), (1, long + "y"), (2, long), (2, long), (3, long + "z"), (1, long + "z"), (3, long + "z")]
    found = sorted(map(tuple, equal_texts(make(rows)).collect()))
    assert found == sorted([(1, sha(long), 2, 3, False), (2, sha(long), 2, 3, True), (2, sha(long), 2, 3, False),
                            (1, sha(long + "y"), 1, 1, True), (1, sha(long + "z"), 3, 3, False),
                            (3, sha(long + "z"), 3, 3, True), (3, sha(long + "z"), 3, 3, False)])
