"""Joins of bars with short lists leave the bars where they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from minutebars.operators import snapshot
from minutebars.schemas import PUBLIC_BARS, RAW_BARS

T = dt.datetime
PART = "stock/600000_SH/part_a.parquet"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(
        [(PART, 0, "600000.SH", "stock", None, 0, T(2024, 1, 2, 9, 30), 1.0, 1.0, 2.0, 0.5, 100, 1000, "20240102")], RAW_BARS)


@pytest.fixture()
def stored(spark):
    bars = [(s, "SH", T(2024, 1, 2, 9, 31), 1.0, 2.0, 0.5, 1.0, 100, 1000.0) for s in ("600000", "600001")]
    return spark.createDataFrame(bars, PUBLIC_BARS).withColumns({"_src_file": F.lit("s"), "_src_row": F.lit(0).cast("long")})


def test_stored_bars_do_not_move_to_find_overlaid_instruments(raw, stored):
    after = snapshot.overlay_parts(stored, snapshot.scan_raw_parts(raw))
    assert after.count() == 3
    assert "SortMergeJoin" not in plan(after)
