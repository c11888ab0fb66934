"""Jobs that write: raw parts, the snapshot, run logs, reports and extracts.

Each job writes into a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and returns what it reads back, so the
result shows exactly what was stored.  The writing functions themselves
take their target folder as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.operators import coverage as cov
from minutebars.operators import ingest, quality, requests as req, runs, snapshot, universe
from minutebars.plans import coverage as coverage_plans
from minutebars.plans import ingest as ingest_plans
from minutebars.plans import runs as run_plans
from minutebars.plans import universe as universe_plans
from minutebars.plans.snapshot import stored_snapshot
from minutebars.schemas import PUBLIC_COLUMNS, RAW_BARS, TABLES
from minutebars.functions.codes import canonical_code
from minutebars.functions.plan import evaluate_once, spread
from minutebars.session import checkpoint_dir, materialize, scratch_dir
from minutebars.sources import files, sinks, store
from minutebars.sources.tables import read_table
from minutebars.sources.universe import load_universe

# Markers that must never appear in published paths or file metadata.
FORBIDDEN_MARKERS = ("tushare",)
RUN_ID = "run-0001"


class PublicationBlocked(RuntimeError):
    """Raised when a build has failures or a published file holds a marker."""


def refuse_markers(spark: SparkSession, root: str, markers: tuple[str, ...] = FORBIDDEN_MARKERS) -> None:
    """Stop when a written file holds a forbidden marker or cannot be searched."""
    hits = files.scan_markers(files.list_files(spark, root), markers)
    if not hits.isEmpty():
        raise PublicationBlocked("a published file holds a forbidden marker or cannot be read")


def raw_parts_from_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars of every request's newest answer with their range label."""
    raw = ingest_plans.raw_bars_from_answers(spark, data_dir)[2]
    # From the unparsed answers, whose bodies are then neither moved nor parsed once more.
    labels = ingest.newest_responses(read_table(spark, data_dir, "responses")).select(
        "request_id", F.concat_ws("_", "requested_start", "requested_end").alias("range_label")
    )
    return raw.join(labels, "request_id")


def write_raw_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one raw part per instrument and range, then read all parts back."""
    root = scratch_dir(spark, "raw_parts")
    sinks.write_raw_parts(raw_parts_from_answers(spark, data_dir), root)
    return sinks.read_raw_parts(spark, root).select(
        "ts_code", "range_label", "trade_time", "open", "close", "high", "low", "vol", "amount",
        "trade_date", "page_offset",
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rebuilt bars as a sorted, compressed snapshot and read it back."""
    root = scratch_dir(spark, "snapshot")
    compacted = snapshot.compact_parts(snapshot.scan_raw_parts(read_table(spark, data_dir, "raw_bars")), ranged=True)
    store.write_snapshot(compacted, root)
    return store.read_snapshot(spark, root)


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the receipts and manifest of one run and read the manifest back."""
    root = scratch_dir(spark, "run_log")
    outcomes = ingest_plans.ingest_receipts(spark, data_dir)
    sinks.write_run_log(outcomes.where(F.col("status") == "complete"), RUN_ID, f"{root}/receipts")
    sinks.write_run_log(outcomes, RUN_ID, f"{root}/manifest")
    back = sinks.read_run_log(spark, f"{root}/manifest", outcomes.schema)
    return back.select("run_id", *outcomes.columns)


def write_coverage_reports(frames: coverage_plans.CoverageFrames, root: str) -> dict[str, DataFrame]:
    """Write coverage, intervals and absent instruments as CSV and the summary as JSON."""
    report = materialize(
        cov.coverage_report(frames.bars, frames.days, frames.ranges, frames.expected, frames.calendar), "coverage_report")
    intervals = materialize(cov.missing_intervals(frames.missing), "missing_intervals")
    absent = materialize(cov.absent_instruments(frames.listings, frames.days), "absent_instruments")
    summary = cov.snapshot_summary(frames.calendar, report, intervals, absent)
    sinks.write_csv_report(report, f"{root}/coverage", ["exchange", "symbol"])
    sinks.write_csv_report(intervals, f"{root}/missing_intervals", ["exchange", "symbol", "start_date"])
    sinks.write_csv_report(absent, f"{root}/absent_instruments", ["exchange", "symbol"])
    sinks.write_json_summary(summary, f"{root}/summary")
    return {"coverage": report, "missing_intervals": intervals, "absent_instruments": absent,
            "summary": summary}


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coverage reports and summary; return the coverage CSV read back as text."""
    root = scratch_dir(spark, "reports")
    written = write_coverage_reports(coverage_plans.coverage_frames(spark, data_dir), root)
    return sinks.read_csv_report(spark, f"{root}/coverage", written["coverage"].columns)


def export_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV extract per valid history request and report what was written."""
    root = scratch_dir(spark, "extracts")
    requests = req.history_requests(req.validate_requests(read_table(spark, data_dir, "commands")))
    answers = materialize(req.answer_history(requests, stored_snapshot(spark, data_dir)), "answers")
    report = materialize(req.extract_report(requests, answers), "extract_report")
    sinks.write_extracts(answers, report.where(F.col("empty")), root)
    return report


def build_etf_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ETF universe CSV sorted by code and its counts; read the CSV back."""
    root = scratch_dir(spark, "etf_list")
    etfs = universe_plans.etf_universe(spark, data_dir)
    sinks.write_csv_report(etfs, f"{root}/etf_universe", ["ts_code"])
    sinks.write_json_summary(universe.universe_counts(etfs), f"{root}/counts")
    return sinks.read_csv_report(spark, f"{root}/etf_universe", etfs.columns)


@dataclass
class RebuildResult:
    snapshot: DataFrame
    reports: dict[str, DataFrame]
    root: str


def rebuild(spark: SparkSession, data_dir: str, root: str, markers=FORBIDDEN_MARKERS) -> RebuildResult:
    """Build unpublished instruments from the raw layer, write reports, scan for markers.

    Published instruments are reused as stored.  Any build failure stops
    the job before anything is written; a marker in a written path or file,
    or a file that cannot be searched, fails it after writing.
    """
    raw = read_table(spark, data_dir, "raw_bars")
    failures = quality.build_failures(raw)
    if failures.limit(1).count() > 0:
        raise PublicationBlocked("raw instrument folders cannot be built; no report is written")
    published = read_table(spark, data_dir, "minute_bars")
    scanned = snapshot.scan_raw_parts(raw)
    unpublished = snapshot.raw_instruments(scanned).join(
        published.select(*snapshot.KEY).distinct(), snapshot.KEY, "left_anti"
    )
    new_series = snapshot.compact_parts(scanned.join(unpublished, snapshot.KEY, "left_semi"))
    store.write_snapshot(new_series, f"{root}/snapshot")
    built = store.read_snapshot(spark, f"{root}/snapshot").join(unpublished, snapshot.KEY, "left_semi")
    after = published.select(*PUBLIC_COLUMNS).unionByName(built)
    frames = coverage_plans.coverage_frames(spark, data_dir, bars=after)
    reports = write_coverage_reports(frames, f"{root}/reports")
    refuse_markers(spark, root, markers)
    return RebuildResult(after, reports, root)


def rebuild_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after an incremental rebuild (reports and new series are written)."""
    return rebuild(spark, data_dir, scratch_dir(spark, "rebuild")).snapshot


def scan_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of a freshly written snapshot and its reports that hold a forbidden marker."""
    root = scratch_dir(spark, "published")
    compacted = snapshot.compact_parts(snapshot.scan_raw_parts(read_table(spark, data_dir, "raw_bars")))
    store.write_snapshot(compacted, f"{root}/snapshot")
    write_coverage_reports(coverage_plans.coverage_frames(spark, data_dir), f"{root}/reports")
    return files.scan_markers(files.list_files(spark, root), FORBIDDEN_MARKERS)


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns that each table file of the dataset folder lacks.

    Every ``<table>.parquet`` file (or folder of files) is checked against
    the schema its readers declare; files lacking nothing are omitted.
    """
    declared = F.create_map(*[F.lit(x) for name, schema in TABLES.items() for x in (name, schema.names)])
    facts = files.file_facts(files.list_files(spark, data_dir)).withColumn(
        "table", F.regexp_extract("relative", r"^([^/]+)\.parquet(/.*)?$", 1)).where(F.col("table").isin(*TABLES))
    found = files.missing_columns(facts, F.element_at(declared, F.col("table")))
    return found.select(F.col("relative").alias("file"), "table", "missing", "error")


def export_run(spark: SparkSession, data_dir: str, root: str | None = None, run_id: str = RUN_ID,
               strict: bool = False) -> DataFrame:
    """Run a whole export and return its manifest, one row per request.

    Selects listed instruments, skips requests whose receipt matches the
    written part, decodes the newest answers of the rest into raw parts,
    overlays them on the snapshot, and writes parts, snapshot partitions,
    receipts with overlay statistics, the manifest and the run summary, in
    that order.  Answers are parsed once and the overlay is computed once:
    each stage is written to the shared checkpoint folder before the next
    reads it, so a lost executor costs a re-read rather than a re-parse.
    """
    root = root or scratch_dir(spark, "export")
    selected = load_universe(read_table(spark, data_dir, "stock_basic"))
    newest_rows = ingest.newest_responses(read_table(spark, data_dir, "responses"))
    code = F.col("requested_code")
    symbol, exchange = F.substring_index(code, ".", 1), F.substring_index(code, ".", -1)
    requests = materialize(
        evaluate_once(newest_rows.drop("body"), requested_code=canonical_code(F.col("code")))
        .join(selected.select(F.col("ts_code").alias("requested_code")), "requested_code", "left_semi")
        .withColumn(
            "part_file",
            F.concat(F.lit("stock/"), symbol, F.lit("_"), exchange, F.lit("/part_"), F.col("requested_start"),
                     F.lit("_"), F.col("requested_end"), F.lit(".parquet")),
        ),
        "export_requests",
    )
    raw = read_table(spark, data_dir, "raw_bars")
    receipts = read_table(spark, data_dir, "part_receipts")
    plan = runs.resume_plan(
        requests.select(F.lit(run_id).alias("run_id"), F.col("requested_code").alias("ts_code"),
                        F.lit("stock").alias("asset"), "requested_start", "requested_end",
                        F.col("part_file").alias("raw_file")),
        receipts, raw,
    )
    skipped = plan.where(F.col("action") == runs.SKIPPED).select("part_file").distinct()
    todo_ids = requests.join(skipped, "part_file", "left_anti").select("response_id", "part_file")
    answers = materialize(
        ingest.scan_responses(spread(newest_rows.join(todo_ids.select("response_id"), "response_id",
                                                                "left_semi"))).drop("body"),
        "export_answers",
    )
    decoded = materialize(ingest.decode_bars(answers), "export_decoded")
    bars = materialize(ingest.to_raw_bars(answers, ingest.clip_to_range(decoded, answers)), "export_raw")
    outcomes = materialize(ingest.ingest_receipts(answers, decoded, bars), "export_outcomes")

    labelled = bars.join(
        requests.select("request_id", F.concat_ws("_", "requested_start", "requested_end").alias("range_label"),
                        "part_file"),
        "request_id",
    )
    sinks.write_raw_parts(labelled, f"{root}/raw")
    as_raw = labelled.select(
        *[F.col(f.name) if f.name in labelled.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in RAW_BARS.fields if f.name != "row_pos"],
        F.lit(0).cast("long").alias("row_pos"),
    )
    scanned = snapshot.scan_raw_parts(as_raw)
    incoming = materialize(snapshot.compact_parts(scanned), "export_incoming")
    touched = snapshot.raw_instruments(scanned)
    existing = stored_snapshot(spark, data_dir)
    after = materialize(
        snapshot.overlay_snapshot(existing, incoming, touched).join(touched, snapshot.KEY, "left_semi"),
        "export_overlay",
    )
    store.write_snapshot(after, f"{root}/snapshot")
    stats = snapshot.overlay_stats(existing, incoming)
    keyed = outcomes.where(F.col("status") == "complete").withColumn(
        "symbol", F.substring_index("ts_code", ".", 1)).withColumn("exchange", F.substring_index("ts_code", ".", -1))
    receipts_out = keyed.join(stats, snapshot.KEY, "left").drop("symbol", "exchange")
    sinks.write_run_log(receipts_out, run_id, f"{root}/receipts")

    names = selected.select(F.col("ts_code").alias("_code"), "name")
    done = outcomes.join(todo_ids.join(requests.select("response_id", "request_id"), "response_id"),
                         "request_id").select(
        "request_id", "ts_code", "status",
        F.when(F.col("status") == "complete", F.lit("downloaded")).alias("resume_action"),
        "rows", F.when(F.col("status") == "complete", F.col("part_file")).alias("raw_file"), "error",
    )
    skip_rows = requests.join(skipped, "part_file", "left_semi").join(
        receipts.select(F.col("raw_file").alias("part_file"), F.col("rows")), "part_file", "left"
    ).select(
        "request_id", F.col("requested_code").alias("ts_code"), F.lit("complete").alias("status"),
        F.lit(runs.SKIPPED).alias("resume_action"), "rows", F.col("part_file").alias("raw_file"),
        F.lit(None).cast("string").alias("error"),
    )
    manifest = done.unionByName(skip_rows).join(names, F.col("ts_code") == F.col("_code"), "left").select(
        "request_id", "ts_code", "name", "status", "resume_action", F.col("rows").cast("long").alias("rows"),
        "raw_file", "error",
    )
    sinks.write_run_log(manifest, run_id, f"{root}/manifest")
    written = sinks.read_run_log(spark, f"{root}/manifest", manifest.schema).drop("run_id")
    summary = runs.run_summary(
        written.withColumn("run_id", F.lit(run_id)).withColumn("asset", F.lit("stock"))
        .join(requests.select("request_id", "requested_start", "requested_end"), "request_id", "left")
    )
    sinks.write_json_summary(summary, f"{root}/summary")
    if strict:
        runs.require_success(written)
    return written


def _validated(spark: SparkSession, data_dir: str, latest_only: bool) -> DataFrame:
    """Every manifest row, or those of each asset's latest run, with the first defect of its part."""
    manifest = read_table(spark, data_dir, "run_manifest")
    if latest_only:
        manifest = manifest.join(runs.latest_runs(manifest), ["asset", "run_id"], "left_semi")
    return materialize(runs.validate_parts(manifest, runs.part_facts(read_table(spark, data_dir, "raw_bars"))), "validated_parts")


def _write_verdicts(checked: DataFrame, verdicts: DataFrame, root: str, strict: bool) -> DataFrame:
    """Write verdicts as JSON and the failures behind them as CSV; with ``strict``, end with a failure when there are any."""
    sinks.write_json_summary(verdicts, f"{root}/summary")
    sinks.write_csv_report(checked.where(F.col("error").isNotNull()).select("asset", "run_id", "ts_code", "error"),
                           f"{root}/failures", ["asset", "run_id", "ts_code"])
    if strict:
        runs.require_success(verdicts)
    return verdicts


def validate_batch(spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Validate each asset's latest run and write its verdict and failures."""
    checked = _validated(spark, data_dir, latest_only=True)
    return _write_verdicts(checked, runs.validate_batch(checked), root or scratch_dir(spark, "validation"), strict)


def validation_summary(spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Validate every run and write its verdict and failures."""
    checked = _validated(spark, data_dir, latest_only=False)
    return _write_verdicts(checked, runs.validation_summary(checked), root or scratch_dir(spark, "validation"), strict)


def publish_snapshot(spark: SparkSession, data_dir: str, target: str, disclose_partial_day: bool = False) -> None:
    """Store the dataset's snapshot at ``target``, unless a check of the publication gate fails.

    A last day without closing bars passes only when it is disclosed as partial.
    """
    runs.require_publishable(run_plans.publication_gate(spark, data_dir), disclose_partial_day)
    store.write_snapshot(stored_snapshot(spark, data_dir), target)


def sync_raw_parts(spark: SparkSession, data_dir: str, mirror: str | None = None) -> DataFrame:
    """Mirror completed parts and their receipts; class each as installed, present or failed.

    A part is present when the mirror already holds the same rows (count
    and an order-free content hash).  Outcomes are decided against the
    mirror before copying and then checkpointed, so the returned result
    does not change once the copies exist.
    """
    checkpoint_dir(spark)
    mirror = mirror or scratch_dir(spark, "mirror")
    manifest = runs.manifest_parts(read_table(spark, data_dir, "run_manifest")).where(
        F.col("status") == "complete"
    )
    raw = read_table(spark, data_dir, "raw_bars")
    row_hash = F.xxhash64(*[F.col(f.name) for f in RAW_BARS.fields if f.name != "part_file"])
    source = raw.groupBy("part_file").agg(F.count(F.lit(1)).alias("_n"), F.sum(row_hash.cast("decimal(38,0)")).alias("_h"))
    mirrored_raw = sinks.read_mirror(spark, f"{mirror}/parts")
    target = mirrored_raw.groupBy("part_file").agg(F.count(F.lit(1)).alias("_tn"), F.sum(row_hash.cast("decimal(38,0)")).alias("_th"))
    rows = manifest.join(source, "part_file", "left").join(target, "part_file", "left")
    outcome = (
        F.when(~F.col("ts_code").contains(".") | F.col("_n").isNull(), F.lit("failed"))
        .when((F.col("_n") == F.col("_tn")) & (F.col("_h") == F.col("_th")), F.lit("present"))
        .otherwise(F.lit("installed"))
    )
    result = materialize(rows.select("run_id", "ts_code", "part_file", outcome.alias("outcome")), "sync_outcomes")
    installed = result.where(F.col("outcome") == "installed").select("part_file").distinct()
    sinks.write_mirror(raw.join(installed, "part_file", "left_semi"), f"{mirror}/parts")
    receipts = read_table(spark, data_dir, "part_receipts").join(
        installed.withColumnRenamed("part_file", "raw_file"), "raw_file", "left_semi"
    )
    sinks.write_mirror_receipts(receipts, f"{mirror}/receipts")
    totals = result.groupBy("run_id").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("installed", "present", "failed")]
    )
    sinks.write_json_summary(totals, f"{mirror}/totals")
    return result
