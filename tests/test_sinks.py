"""Writers round-trip exactly: what is read back equals what was written."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from minutebars.operators import snapshot
from minutebars.plans import ingest as ingest_plans
from minutebars.plans.publish import raw_parts_from_answers
from minutebars.sources import sinks
from minutebars.sources.tables import read_table

from helpers import rows_of


def test_raw_parts_round_trip_and_rewrite_one_part(spark, sf001):
    root = tempfile.mkdtemp(prefix="parts-")
    rows = raw_parts_from_answers(spark, sf001)
    sinks.write_raw_parts(rows, root)
    back = sinks.read_raw_parts(spark, root)
    cols = sinks.RAW_PART_COLUMNS
    assert rows_of(back, cols) == rows_of(rows.select(*cols), cols)
    label = rows.select("ts_code", "range_label").first()
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*/*/*.parquet")}
    one = rows.where((F.col("ts_code") == label.ts_code) & (F.col("range_label") == label.range_label))
    sinks.write_raw_parts(one, root)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*/*/*.parquet")}
    untouched = [p for p in before if f"range_label={label.range_label}" not in p
                 or f"ts_code={label.ts_code}" not in p]
    assert all(after.get(p) == before[p] for p in untouched)
    assert rows_of(sinks.read_raw_parts(spark, root), cols) == rows_of(rows.select(*cols), cols)


def test_mirrored_part_has_one_receipt(spark, tmp_path):
    root = str(tmp_path / "receipts")
    for rows in ([("stock/a.parquet", 1), ("stock/b.parquet", 2)], [("stock/a.parquet", 3)]):
        sinks.write_mirror_receipts(spark.createDataFrame(rows, "raw_file string, rows long"), root)
    back = spark.read.parquet(root).select("raw_file", "rows")
    assert rows_of(back) == [("stock/a.parquet", 3), ("stock/b.parquet", 2)]


def test_run_log_appends_runs(spark, sf001):
    root = tempfile.mkdtemp(prefix="runlog-")
    outcomes = ingest_plans.ingest_receipts(spark, sf001)
    sinks.write_run_log(outcomes, "run-0001", root)
    sinks.write_run_log(outcomes.limit(3), "run-0002", root)
    sinks.write_run_log(outcomes, "run-0001", root)
    back = sinks.read_run_log(spark, root, outcomes.schema)
    assert back.where("run_id = 'run-0001'").count() == outcomes.count()
    assert back.where("run_id = 'run-0002'").count() == 3
    assert rows_of(back.where("run_id = 'run-0001'").drop("run_id")) == rows_of(outcomes)
