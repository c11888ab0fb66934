"""Further checks against plain-Python versions and properties over whole tables."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from minutebars.plans import publish, runs, snapshot
from minutebars.plans.snapshot import stored_snapshot
from minutebars.sources.tables import read_table

from helpers import norm, rows_of


def clean(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def latest_bars(data_dir):
    """minute_bars rows, last stored row per minute, NaN as None (single-file table)."""
    last = {}
    for r in pq.read_table(f"{data_dir}/minute_bars.parquet").to_pylist():
        last[(r["symbol"], r["exchange"], r["timestamp"])] = {k: clean(v) for k, v in r.items()}
    return last


def rollup(rows):
    rows = sorted(rows, key=lambda r: r["timestamp"])
    vols = [r["volume"] for r in rows if r["volume"] is not None]
    turns = [r["turnover"] for r in rows if r["turnover"] is not None]
    highs = [r["high"] for r in rows if r["high"] is not None]
    lows = [r["low"] for r in rows if r["low"] is not None]
    return (rows[0]["open"], max(highs) if highs else None, min(lows) if lows else None, rows[-1]["close"],
            sum(vols) if vols else None, round(sum(turns), 4) if turns else None, len(rows))


def label_5m(ts):
    day = dt.datetime(ts.year, ts.month, ts.day)
    secs = (ts - day).total_seconds()
    return day + dt.timedelta(seconds=math.ceil(secs / 300) * 300)


def test_resample_matches_python(spark, sf001):
    groups5, groups1 = defaultdict(list), defaultdict(list)
    for (s, e, ts), r in latest_bars(sf001).items():
        groups5[(s, e, label_5m(ts))].append(r)
        groups1[(s, e, ts.date())].append(r)
    want5 = sorted(((k[0], k[1], k[2]) + tuple(norm(v) for v in rollup(v)) for k, v in groups5.items()), key=repr)
    want1 = sorted(((k[0], k[1], k[2]) + tuple(norm(v) for v in rollup(v)) for k, v in groups1.items()), key=repr)
    cols = ["open", "high", "low", "close", "volume", "turnover", "bars"]
    got5 = rows_of(snapshot.resample_bars_5m(spark, sf001).withColumn("turnover", F.round("turnover", 4)),
                   ["symbol", "exchange", "bucket"] + cols)
    got1 = rows_of(snapshot.resample_bars_1d(spark, sf001).withColumn("turnover", F.round("turnover", 4)),
                   ["symbol", "exchange", "trade_date"] + cols)
    assert got5 == want5
    assert got1 == want1


def test_reconcile_matches_python(spark, sf001):
    public = latest_bars(sf001)
    raw = {(r.symbol, r.exchange, r.timestamp): r.asDict() for r in snapshot.compact_parts(spark, sf001).collect()}
    stats = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for key in set(public) | set(raw):
        s = stats[key[:2]]
        a, b = raw.get(key), public.get(key)
        s[0] += a is not None
        s[1] += b is not None
        if a and b:
            s[2] += 1
            changed = any(a[c] is not None and b[c] is not None and abs(a[c] - b[c]) > 1e-7
                          for c in ("open", "high", "low", "close", "turnover"))
            changed |= a["volume"] is None or b["volume"] is None or a["volume"] != b["volume"]
            s[5] += changed
        elif a:
            s[3] += 1
        else:
            s[4] += 1
    want = sorted((k[0], k[1], *v) for k, v in stats.items())
    got = rows_of(snapshot.reconcile_layers(spark, sf001),
                  ["symbol", "exchange", "raw_rows", "public_rows", "both_rows", "raw_only", "public_only",
                   "changed_rows"])
    assert got == want


def test_summaries_follow_part_results(spark, sf001):
    parts = runs.validate_parts(spark, sf001).collect()
    per_run = defaultdict(list)
    for p in parts:
        per_run[p.run_id].append(p)
    for r in runs.validation_summary(spark, sf001).collect():
        mine = per_run[r.run_id]
        passing = [p for p in mine if p.error is None]
        assert (r.instruments, r.completed, r.failed) == (len(mine), len(passing), len(mine) - len(passing))
        assert r.records == sum(p.rows for p in passing)
        assert r.failures == sorted({p.ts_code for p in mine if p.error is not None})
        assert r.status == ("pass" if len(passing) == len(mine) else "fail")
    gate = {g.check: (g.passed, g.detail) for g in runs.publication_gate(spark, sf001).collect()}
    failing = sum(1 for r in runs.validation_summary(spark, sf001).collect() if r.status == "fail")
    assert gate["validation_pass"] == (failing == 0, failing)
    changed = sum(r.changed_rows for r in snapshot.reconcile_layers(spark, sf001).collect())
    assert gate["layers_agree"] == (changed == 0, changed)


def test_incremental_build_reuses_published(spark, sf001):
    inc = {(r.symbol, r.exchange): r for r in snapshot.incremental_build(spark, sf001).collect()}
    prof = {(r.symbol, r.exchange): r for r in snapshot.instrument_profile(spark, sf001).collect()}
    pub = defaultdict(int)
    for r in pq.read_table(f"{sf001}/minute_bars.parquet", columns=["symbol", "exchange"]).to_pylist():
        pub[(r["symbol"], r["exchange"])] += 1
    assert set(inc) == set(prof)
    for k, r in inc.items():
        assert r.input_files == prof[k].input_files
        if k in pub:
            assert r.reused and r.records == pub[k] and r.duplicate_records_removed == 0
        else:
            assert not r.reused and r.records == prof[k].records


def test_mirror_rerun_is_present(spark, sf001):
    mirror = tempfile.mkdtemp(prefix="mirror-")
    first = {(r.run_id, r.ts_code): r.outcome for r in publish.sync_raw_parts(spark, sf001, mirror).collect()}
    second = {(r.run_id, r.ts_code): r.outcome for r in publish.sync_raw_parts(spark, sf001, mirror).collect()}
    assert "installed" in first.values()
    assert {k for k, v in first.items() if v == "installed"} == {k for k, v in second.items() if v == "present"}
    assert {k for k, v in first.items() if v == "failed"} == {k for k, v in second.items() if v == "failed"}


def test_failure_status_helpers(spark):
    import pytest as _pytest

    from minutebars.operators.runs import RunFailed, require_publishable, require_success

    gate = spark.createDataFrame(
        [("validation_pass", True, 0), ("layers_agree", True, 0), ("last_day_complete", False, 3)],
        "check string, passed boolean, detail bigint",
    )
    with _pytest.raises(RunFailed):
        require_publishable(gate)
    require_publishable(gate, disclose_partial_day=True)
    verdicts = spark.createDataFrame([("r1", "pass"), ("r2", "fail")], "run_id string, status string")
    with _pytest.raises(RunFailed):
        require_success(verdicts)
    require_success(verdicts.where("status = 'pass'"))


def test_text_after_an_object_is_not_json(spark):
    from minutebars.functions.text import is_json_object

    texts = {'{"a": 1}': True, ' {"a": [1, "]"]}\n': True, "{}": True, '{"a":1}] junk': False, '{"a":1},0] junk': False, '{"a":1}}': False,
             '{"a":1} {"b":2}': False, '{"a":1},{"b":2}': False, "[1]": False, '"{}"': False, "": False, '{"a":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in rows.select("t", is_json_object(F.col("t")).alias("ok")).collect()} == texts


def test_history_reads_only_the_requested_times(spark, sf001):
    from minutebars.plans import requests

    plan = requests.query_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(part for part in plan.split("FileScan")[1:] if "minute_bars" in part)
    assert "timestamp" in scan.split("DataFilters:")[1].split("Format:")[0].replace("isnotnull(timestamp", "")


def test_validation_writes_and_fails(spark, sf001):
    import pytest as _pytest

    from minutebars.operators.runs import RunFailed

    root = tempfile.mkdtemp(prefix="validation-")
    verdicts = publish.validate_batch(spark, sf001, root)
    statuses = {r.status for r in verdicts.collect()}
    assert spark.read.json(f"{root}/summary").count() == verdicts.count()
    failures = spark.read.option("header", True).csv(f"{root}/failures")
    assert failures.columns == ["asset", "run_id", "ts_code", "error"]
    if "fail" in statuses:
        assert failures.count() > 0
        with _pytest.raises(RunFailed):
            publish.validation_summary(spark, sf001, tempfile.mkdtemp(prefix="validation-"), strict=True)


def test_single_shuffle_overlay_equals_two_step(spark, data_root):
    from minutebars.operators import snapshot as snap

    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        existing = stored_snapshot(spark, data_dir)
        scanned = snap.scan_raw_parts(read_table(spark, data_dir, "raw_bars"))
        two_step = snap.overlay_snapshot(existing, snap.compact_parts(scanned))
        assert rows_of(snap.overlay_parts(existing, scanned)) == rows_of(two_step)


def test_overlay_counts_without_overlay(spark, data_root):
    from minutebars.operators import snapshot as snap
    from minutebars.schemas import PUBLIC_COLUMNS

    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        existing = stored_snapshot(spark, data_dir)
        incoming = snap.compact_parts(snap.scan_raw_parts(read_table(spark, data_dir, "raw_bars")))
        stored = existing.select(*PUBLIC_COLUMNS)
        after, pairs = snap.overlay_snapshot(existing, incoming), snap.overlap_diff(stored, incoming)
        before, arriving, rows_after, overlaps, changes = (
            Counter((r.symbol, r.exchange) for r in df.select("symbol", "exchange").collect())
            for df in (stored, incoming, after, pairs, pairs.where("changed")))
        expected = [(*k, before[k], arriving[k], rows_after[k], rows_after[k] - before[k],
                     before[k] + arriving[k] - rows_after[k], overlaps[k], changes[k]) for k in arriving]
        assert sorted(map(tuple, snap.overlay_stats(existing, incoming).collect())) == sorted(expected)
