"""Whitened vectors against NumPy and plain integers."""

import math

import numpy as np
import pytest

from minutebars.llm.whitening import LIFT, whiten

SCHEMA = "vec_id long, embedding array<float>"


def stepped(vector, width):
    return [math.floor(64 * float(np.float32(c))) + LIFT for c in vector] + [LIFT] * (width - len(vector))


def check(spark, rows, components=16):
    """Compare all columns with exact sums in Python and a covariance in NumPy."""
    usable = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for _, v in usable)
    x = {i: stepped(v, width) for i, v in usable}
    fitted = sorted(set(map(tuple, x.values())))
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    spread = np.array([[(n * sum(v[i] * v[j] for v in fitted) - sums[i] * sums[j]) / n ** 2 for j in range(width)]
                       for i in range(width)])
    values = np.linalg.eigvalsh(spread)[::-1]
    values = values[values > 1e-10 * values.sum()]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components).collect()
    assert len(found) == len(usable) * min(components, len(values))
    inverse = np.linalg.pinv(spread, rcond=1e-10)
    by_id = {}
    for r in found:
        assert r.n == n
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-6)
        assert r.identity_error < 1e-6
        by_id.setdefault(r.vec_id, {})[r.component] = r.whitened
    if components >= len(values):
        # The length of a whitened vector does not depend on the signs and order of the axes.
        for i, found_at in by_id.items():
            centred = np.array([(n * a - s) / n for a, s in zip(x[i], sums)])
            assert sum(w * w for w in found_at.values()) == pytest.approx(centred @ inverse @ centred, rel=1e-6, abs=1e-9)


def test_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    rows = list(enumerate(vectors + vectors[:40] + [vectors[0]] * 50))
    check(spark, rows)
    check(spark, rows, components=2)


def test_odd_vectors(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, []), (6, [1.0]),
            (7, [1.0, 2.0, -3.0]), (8, [0.5, 2.5, 9.0]), (9, [0.5, 2.5, 9.0]), (10, [-4.0, 0.0, 0.1])]
    check(spark, rows)


def test_very_large_entries_stay_exact(spark):
    check(spark, [(1, [1e12, 3.0]), (2, [-5e12, 1e11]), (3, [7e11, -4e12]), (4, [0.0, 0.0])])


def test_without_spread_there_is_no_axis(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [])], SCHEMA)).count() == 0
