"""Bars are moved before they are sorted, so what a task sorts does not grow with the files it reads."""

import datetime as dt

import pytest
from helpers import rows_of

from minutebars.operators import snapshot
from minutebars.plans import publish
from minutebars.schemas import RAW_BARS

T = dt.datetime


def sorts_what_it_reads(df) -> bool:
    """Whether a sort comes before the first shuffle of a branch."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Sort [" in plan.rsplit("Exchange ", 1)[1]


@pytest.fixture()
def raw(spark):
    def row(part, pos, minute, close):
        return (part, pos, "600000.SH", "stock", None, 0, T(2024, 1, 2, 9, minute), 1.0, close, 2.0, 0.5, 100, 1000, "20240102")

    first, second = "stock/600000_SH/part_a.parquet", "stock/600000_SH/part_b.parquet"
    return spark.createDataFrame(
        [row(second, 0, 30, None), row(first, 0, 30, 1.0), row(first, 1, 31, 2.0), row(first, 2, 31, 3.0)], RAW_BARS)


def test_raw_rows_are_moved_before_they_are_sorted(raw):
    kept = snapshot.dedup_keep_last(raw)
    assert rows_of(kept, ["trade_time", "close"]) == [(T(2024, 1, 2, 9, 30), None), (T(2024, 1, 2, 9, 31), 3.0)]
    assert not sorts_what_it_reads(kept)


def test_rebuilt_and_stored_bars_are_moved_before_they_are_sorted(spark, raw):
    compacted = snapshot.compact_parts(snapshot.scan_raw_parts(raw))
    assert rows_of(compacted, ["timestamp", "close"]) == [(T(2024, 1, 2, 9, 30), None), (T(2024, 1, 2, 9, 31), 3.0)]
    assert not sorts_what_it_reads(compacted)


def test_snapshot_is_written_from_bars_moved_before_they_are_sorted(spark, raw, tmp_path, monkeypatch):
    raw.write.parquet(f"{tmp_path}/raw_bars.parquet")
    written, write = [], publish.store.write_snapshot
    monkeypatch.setattr(publish.store, "write_snapshot", lambda bars, root: (written.append(bars), write(bars, root)))
    assert rows_of(publish.write_snapshot(spark, str(tmp_path)), ["timestamp", "close"]) == [
        (T(2024, 1, 2, 9, 30), None), (T(2024, 1, 2, 9, 31), 3.0)]
    assert not sorts_what_it_reads(written[0])


def test_new_snapshot_moves_bars_once(spark, raw, tmp_path, monkeypatch):
    raw.write.parquet(f"{tmp_path}/raw_bars.parquet")
    written, write = [], publish.store.by_stored_range
    monkeypatch.setattr(publish.store, "by_stored_range", lambda bars, *n: (written.append(bars), write(bars, *n))[1])
    bars = snapshot.compact_parts(snapshot.scan_raw_parts(spark.read.parquet(f"{tmp_path}/raw_bars.parquet")), ranged=True)
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    for _ in range(2):  # the second version replaces the first
        publish.store.write_snapshot(bars, f"{tmp_path}/stored")
        assert rows_of(publish.store.read_snapshot(spark, f"{tmp_path}/stored"), ["timestamp", "close"]) == [
            (T(2024, 1, 2, 9, 30), None), (T(2024, 1, 2, 9, 31), 3.0)]
    assert len(written) == 1
