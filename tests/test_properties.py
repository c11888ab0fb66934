"""Properties checked against brute force on small built rows and on the tables."""

import datetime as dt
import math
import random

import pytest

from minutebars.functions.plan import global_position
from minutebars.plans import universe as universe_plans
from minutebars.operators.universe import slice_universe


def test_global_position_matches_sort(spark):
    values = random.Random(7).sample(range(10_000), 500)
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.position for r in global_position(df, ["v"], partitions=5).collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}


def _brute_sample(n, k):
    if n <= k:
        return set(range(n))
    step = (n - 1) / (k - 1)
    picks = {math.floor(i * step) for i in range(k - 1)}
    picks.add(n - 1)
    return picks


def test_slices_partition_universe(spark, sf001):
    listed = universe_plans.load_universe(spark, sf001)
    everything = sorted(r.ts_code for r in listed.collect())
    pieces = []
    for i in range(3):
        pieces += [r.ts_code for r in slice_universe(listed, 3, i).collect()]
    assert sorted(pieces) == everything
    assert slice_universe(listed, 3, 0, limit=0).count() == 0
    first = sorted(everything)[0::3][:2]
    assert sorted(r.ts_code for r in slice_universe(listed, 3, 0, limit=2).collect()) == first
