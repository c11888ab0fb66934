"""Export runs: manifests, receipts, resume decisions and batch validation.

A manifest row is one instrument of one run; its part is the raw file it
names, or the path its code and range imply.  Part facts (existence, row
count, order, duplicates, volumes) are aggregated per part file from the
raw rows, so validation reads every row without sampling and without
holding a file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.codes import split_ts_code
from minutebars.functions.dates import day_from_14
from minutebars.functions.text import strip
from minutebars.operators.dedup import keep_last
from minutebars.operators.quality import CHUNK_ROWS

COMPLETE = "complete"
SKIPPED = "skipped_complete"


def implied_part(asset: Column, ts_code: Column, start: Column, end: Column) -> Column:
    """``<asset>/<symbol>_<exchange>/part_<start>_<end>.parquet`` for a code and range."""
    symbol, exchange = split_ts_code(ts_code)
    return F.concat(asset, F.lit("/"), symbol, F.lit("_"), exchange, F.lit("/part_"), start, F.lit("_"),
                    end, F.lit(".parquet"))


def manifest_parts(manifest: DataFrame) -> DataFrame:
    """Manifest rows with ``part_file``: the named raw file or the implied one."""
    return manifest.withColumn(
        "part_file",
        F.coalesce(
            F.col("raw_file"),
            implied_part(F.col("asset"), F.col("ts_code"), F.col("requested_start"), F.col("requested_end")),
        ),
    )


def part_facts(raw: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per part file: rows, time bounds by position, volume range and defects.

    A part is ``unsorted`` if a time is earlier than the one before it, and has
    a ``duplicate`` if a time equals the one before it, which in a sorted part
    finds every repeated minute.  Rows are read and shuffled once, in chunks of
    ``chunk_rows`` positions; only one summary a chunk is compared across chunks.
    """
    time, vol = F.col("trade_time"), F.col("vol")
    in_chunk = Window.partitionBy("part_file", "_chunk").orderBy("row_pos")
    rows = raw.select("part_file", "row_pos", "trade_time", "vol",
                      F.floor(F.col("row_pos") / F.lit(chunk_rows)).alias("_chunk"))
    chunks = rows.withColumn("_before", F.lag("trade_time").over(in_chunk)).groupBy("part_file", "_chunk").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("trade_time", "row_pos").alias("_first"),
        F.max_by("trade_time", "row_pos").alias("_last"),
        F.min("vol").alias("_min"),
        F.max("vol").alias("_max"),
        F.count_if(vol.isNull() | (vol < 0)).alias("_bad_vol"),
        F.count_if(time < F.col("_before")).alias("_decreases"),
        F.count_if(time == F.col("_before")).alias("_repeats"),
    )
    before = F.lag("_last").over(Window.partitionBy("part_file").orderBy("_chunk"))
    return chunks.withColumn("_before", before).groupBy("part_file").agg(
        F.sum("_rows").alias("part_rows"),
        F.min_by("_first", "_chunk").alias("first_trade_time"),
        F.max_by("_last", "_chunk").alias("last_trade_time"),
        F.min("_min").alias("volume_min"),
        F.max("_max").alias("volume_max"),
        (F.count_if((F.col("_decreases") > 0) | (F.col("_first") < F.col("_before"))) > 0).alias("unsorted"),
        (F.count_if((F.col("_repeats") > 0) | (F.col("_first") == F.col("_before"))) > 0).alias("duplicate"),
        (F.sum("_bad_vol") > 0).alias("invalid_volume"),
    )


def part_sizes(raw: DataFrame) -> DataFrame:
    return raw.groupBy("part_file").agg(F.count(F.lit(1)).cast("long").alias("part_rows"))


def resume_plan(manifest: DataFrame, receipts: DataFrame, raw: DataFrame) -> DataFrame:
    """``skipped_complete`` when the part exists and a ``complete`` receipt counts its rows; else ``pending``."""
    rows = manifest_parts(manifest).join(part_sizes(raw), "part_file", "left").join(
        receipts.select(F.col("raw_file").alias("part_file"), F.col("status").alias("_r_status"),
                        F.col("rows").alias("_r_rows")),
        "part_file",
        "left",
    )
    skip = (
        F.col("part_rows").isNotNull()
        & (F.coalesce(F.col("_r_status"), F.lit("")) == COMPLETE)
        & (F.col("_r_rows") == F.col("part_rows"))
    )
    return rows.select(
        "run_id", "ts_code", "part_file",
        F.when(F.coalesce(skip, F.lit(False)), F.lit(SKIPPED)).otherwise(F.lit("pending")).alias("action"),
    )


def latest_runs(manifest: DataFrame) -> DataFrame:
    """The latest run per asset: greatest last completion time, ties to the greater run id."""
    runs = manifest.groupBy("asset", "run_id").agg(F.max("completed_at").alias("_done"))
    return keep_last(runs, ["asset"], ["_done", "run_id"]).select("asset", "run_id")


def scan_manifest(manifest: DataFrame, receipts: DataFrame) -> DataFrame:
    """Manifest rows of each asset's latest run with the receipt of the part they name."""
    latest = manifest.join(latest_runs(manifest), ["asset", "run_id"], "left_semi")
    rec = receipts.select(
        F.col("raw_file"), F.col("status").alias("receipt_status"), F.col("rows").alias("receipt_rows"),
        F.lit(True).alias("_has"),
    )
    return latest.join(rec, "raw_file", "left").select(
        "run_id", "ts_code", "asset", "status", "resume_action", "requested_start", "requested_end",
        "rows", "raw_file", "error",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_receipt"),
        "receipt_status", "receipt_rows",
    )


def run_summary(manifest: DataFrame) -> DataFrame:
    """Selected, completed, skipped and failed instruments per run, and its status."""
    skipped = F.coalesce(F.col("resume_action") == SKIPPED, F.lit(False))
    completed = ~skipped & F.coalesce(F.col("status") == COMPLETE, F.lit(False))
    out = manifest.groupBy("run_id").agg(
        F.max("asset").alias("asset"),
        F.count(F.lit(1)).cast("long").alias("selected"),
        F.count_if(completed).cast("long").alias("completed"),
        F.count_if(skipped).cast("long").alias("skipped"),
        F.min("requested_start").alias("requested_start"),
        F.max("requested_end").alias("requested_end"),
    )
    failed = F.col("selected") - F.col("completed") - F.col("skipped")
    return out.select(
        "run_id", "asset",
        F.when(failed == 0, F.lit("complete")).otherwise(F.lit("complete_with_failures")).alias("status"),
        "selected", F.col("selected").alias("processed"), "completed", "skipped",
        failed.cast("long").alias("failed"), "requested_start", "requested_end",
    )


def validate_parts(manifest: DataFrame, facts: DataFrame) -> DataFrame:
    """The first defect of the part behind every manifest row, and its statistics."""
    rows = manifest_parts(manifest).join(facts, "part_file", "left")
    exists = F.col("part_rows").isNotNull()
    error = (
        F.when(F.coalesce(F.col("status"), F.lit("")) != COMPLETE, F.lit("manifest_status"))
        .when(~exists, F.lit("missing_file"))
        .when(F.col("unsorted"), F.lit("unsorted"))
        .when(F.col("duplicate"), F.lit("duplicate"))
        .when(F.col("invalid_volume"), F.lit("invalid_volume"))
    )
    return rows.select(
        "run_id", "ts_code", "asset", "part_file", error.alias("error"),
        F.col("part_rows").alias("rows"),
        F.when(exists, F.coalesce(F.col("part_rows") == F.col("rows"), F.lit(False))).alias("rows_match"),
        "first_trade_time", "last_trade_time", "volume_min", "volume_max",
    )


def _verdict(checked: DataFrame, group: list[str]) -> DataFrame:
    passing = F.col("error").isNull()
    return checked.groupBy(*group).agg(
        F.count(F.lit(1)).cast("long").alias("instruments"),
        F.count_if(passing).cast("long").alias("completed"),
        F.count_if(~passing).cast("long").alias("failed"),
        F.coalesce(F.sum(F.when(passing, F.col("rows"))), F.lit(0)).cast("long").alias("records"),
        F.min(F.when(passing, F.col("first_trade_time"))).alias("first_trade_time"),
        F.max(F.when(passing, F.col("last_trade_time"))).alias("last_trade_time"),
        F.array_sort(F.collect_set(F.when(~passing, F.col("ts_code")))).alias("failures"),
    ).withColumn("status", F.when(F.col("failed") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def validation_summary(checked: DataFrame) -> DataFrame:
    """Per run: totals over passing parts, the failing instruments and the verdict."""
    return _verdict(checked, ["run_id"]).select(
        "run_id", "instruments", "completed", "failed", "records", "first_trade_time", "last_trade_time",
        "failures", "status",
    )


def validate_batch(checked: DataFrame) -> DataFrame:
    """The verdict of each asset's run, from the checked parts of its latest one."""
    return _verdict(checked, ["asset", "run_id"]).select(
        "asset", "run_id", "instruments", "completed", "failed", "records", "first_trade_time",
        "last_trade_time", "status",
    )


def publication_gate(summary: DataFrame, reconciled: DataFrame, bars: DataFrame) -> DataFrame:
    """Readiness checks of a snapshot: ``check``, ``passed``, ``detail``.

    ``validation_pass`` counts failing runs, ``layers_agree`` sums changed
    minutes between layers, and ``last_day_complete`` counts instruments
    with a bar on the latest bar day but none at 15:00 that day.
    """
    failing_runs = summary.agg(F.count_if(F.col("status") == "fail").cast("long").alias("detail"))
    changed = reconciled.agg(F.coalesce(F.sum("changed_rows"), F.lit(0)).cast("long").alias("detail"))
    last_midnight = bars.agg(F.to_date(F.max("timestamp")).cast("timestamp_ntz")).scalar()
    on_last = bars.where(F.col("timestamp") >= last_midnight).groupBy("symbol", "exchange").agg(
        F.count_if((F.hour("timestamp") == 15) & (F.minute("timestamp") == 0)).alias("_close_bars")
    )
    partial = on_last.agg(F.count_if(F.col("_close_bars") == 0).cast("long").alias("detail"))
    checks = (
        failing_runs.select(F.lit("validation_pass").alias("check"), "detail")
        .unionByName(changed.select(F.lit("layers_agree").alias("check"), "detail"))
        .unionByName(partial.select(F.lit("last_day_complete").alias("check"), "detail"))
    )
    return checks.select("check", (F.col("detail") == 0).alias("passed"), "detail")


def history_boundaries(outcomes: DataFrame, bars: DataFrame) -> DataFrame:
    """What request outcomes reveal about each code's available history.

    Per request: the code's first and last bar seen in any complete answer,
    whether the answer starts after the first trading day of the requested
    range (a truncated start), whether its last day lacks the 15:00 bar (a
    partial day), and
    for requests without bars a class: ``rejected`` (the answer was
    refused), ``before_history`` or ``after_history`` (the range lies
    outside all bars seen for the code), ``no_history`` (no bars for the
    code at all) or ``gap`` (bars exist on both sides).  Trading days are
    those on which any code has a bar in ``bars`` (``trade_time``), so a
    range that begins on a weekend or holiday is not called truncated.
    """
    complete = F.col("status") == COMPLETE
    per_code = outcomes.groupBy("ts_code").agg(
        F.min(F.when(complete, F.col("first_trade_time"))).alias("first_available"),
        F.max(F.when(complete, F.col("last_trade_time"))).alias("last_available"),
    )
    rows = outcomes.join(per_code, "ts_code", "left")
    req_start = F.to_date(F.substring("requested_start", 1, 8), "yyyyMMdd")
    req_end_ts = F.try_to_timestamp(F.col("requested_end"), F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")
    req_start_ts = F.try_to_timestamp(F.col("requested_start"), F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")
    # One entry per calendar day at most, whatever the number of bars.
    trading_days = bars.select(F.to_date("trade_time").alias("day")).distinct().agg(F.collect_list("day")).scalar()
    rows = rows.withColumn("_trading_days", trading_days)
    first_open = F.array_min(F.filter("_trading_days", lambda day: day >= req_start))
    truncated = complete & F.coalesce(F.to_date("first_trade_time") > first_open, F.lit(False))
    last_bar_day_partial = complete & ~(
        (F.hour("last_trade_time") == 15) & (F.minute("last_trade_time") == 0)
    )
    empty_class = (
        F.when(complete, F.lit(None).cast("string"))
        .when(~F.col("error").isin("no_bars", "decode"), F.lit("rejected"))
        .when(F.col("first_available").isNull(), F.lit("no_history"))
        .when(req_end_ts < F.col("first_available"), F.lit("before_history"))
        .when(req_start_ts > F.col("last_available"), F.lit("after_history"))
        .otherwise(F.lit("gap"))
    )
    return rows.select(
        "request_id", "ts_code", "requested_start", "requested_end", "status", "error",
        "first_trade_time", "last_trade_time", "first_available", "last_available",
        truncated.alias("truncated_start"), last_bar_day_partial.alias("partial_last_day"),
        empty_class.alias("empty_class"),
    )


EXPORT = ["requested_start", "requested_end"]


def _export_members(manifest: DataFrame, universe: DataFrame, asset: str) -> DataFrame:
    """Each code that an export tried, whether any of its rows is complete, and whether it is a member of the universe.

    Runs with the same requested range are shards of one export.
    """
    done = F.bool_or(F.coalesce(F.col("status") == COMPLETE, F.lit(False)))
    tried = manifest.where(F.col("asset") == asset).groupBy(*EXPORT, "ts_code").agg(done.alias("_done"))
    return tried.join(universe.select("ts_code", F.lit(True).alias("_member")), "ts_code", "left")


def export_completeness(manifest: DataFrame, universe: DataFrame, asset: str = "stock") -> DataFrame:
    """How far each export covered the intended universe, and how many codes it exported beyond it."""
    member = F.col("_member").isNotNull()
    size = F.coalesce(universe.agg(F.count(F.lit(1))).scalar(), F.lit(0))
    counts = _export_members(manifest, universe, asset).groupBy(*EXPORT).agg(
        F.count_if(member & F.col("_done")).alias("completed"), F.count_if(member & ~F.col("_done")).alias("failed"),
        F.count_if(~member).alias("outside_universe"))
    rows = counts.withColumn("universe", size).withColumn("not_attempted", F.col("universe") - F.col("completed") - F.col("failed"))
    return rows.select(*EXPORT, "universe", "completed", "failed", "not_attempted", "outside_universe",
                       (F.col("failed") + F.col("not_attempted") + F.col("outside_universe") == 0).alias("matches"))


def incomplete_members(manifest: DataFrame, universe: DataFrame, asset: str = "stock") -> DataFrame:
    """Members of the universe that an export failed to complete or never tried, with that state."""
    tried = _export_members(manifest, universe, asset)
    failed = tried.where("_member AND NOT _done").select(*EXPORT, "ts_code", F.lit("failed").alias("state"))
    # One entry for each export, so about one a month.
    exports = tried.agg(F.collect_set(F.struct(*EXPORT))).scalar()
    attempted = tried.groupBy("ts_code").agg(F.collect_set(F.struct(*EXPORT)).alias("_tried"))
    missed = universe.select("ts_code").join(attempted, "ts_code", "left").withColumn("_all", exports)
    left = F.when(F.col("_tried").isNull(), F.col("_all")).otherwise(F.array_except("_all", "_tried"))
    return failed.unionByName(missed.select("ts_code", F.inline(left)).withColumn("state", F.lit("not_attempted")))


def triage_failures(manifest: DataFrame, listing_days: DataFrame) -> DataFrame:
    """What to do about every request that did not complete.

    ``listing_days`` has ``asset``, ``ts_code``, ``listing_date`` and ``delisting_date``; unknown days rule
    nothing out.  ``cured``: a complete request covers the range.  ``run_down``: nothing in the run completed.
    ``request_error``: the message says something other than that there are no bars.  ``not_listed``: the range lies outside the
    listing.  ``before_history``: the source's bars begin later.  Else ``no_data``.
    """
    complete = F.coalesce(F.col("status") == COMPLETE, F.lit(False))
    lines = F.filter(F.transform(F.split("error", r"\r\n|\r|\n"), strip), lambda line: line != "")
    failed = manifest.where(~complete).withColumn("message", F.try_element_at(lines, F.lit(-1)))
    same = failed.where("message IS NOT NULL").groupBy("message").agg(F.count(F.lit(1)).alias("same_message"))
    runs = manifest.groupBy("run_id").agg(F.bool_or(complete).alias("_any_complete"))
    # One entry for each run that an instrument was part of.
    done = manifest.where(complete).groupBy("ts_code", "asset").agg(F.collect_set(F.struct(*EXPORT)).alias("_done"))
    rows = (failed.join(same, "message", "left").join(runs, "run_id").join(done, ["ts_code", "asset"], "left")
            .join(listing_days, ["ts_code", "asset"], "left"))
    start, end = F.col("requested_start"), F.col("requested_end")

    def any_done(test) -> Column:
        return F.coalesce(F.exists("_done", test), F.lit(False))

    outside = F.coalesce(day_from_14(end) < F.col("listing_date"), F.lit(False)) | F.coalesce(
        day_from_14(start) > F.col("delisting_date"), F.lit(False))
    finding = (
        F.when(any_done(lambda d: (d.requested_start <= start) & (d.requested_end >= end)), "cured")
        .when(~F.col("_any_complete"), "run_down")
        .when(~F.coalesce(F.lower("message").contains("no bars"), F.lit(False)), "request_error")
        .when(outside, "not_listed")
        .when(any_done(lambda d: d.requested_start > start) & ~any_done(lambda d: d.requested_start < start), "before_history")
        .otherwise("no_data")
    )
    return rows.select("run_id", "ts_code", "message", "same_message", finding.alias("finding"))


class RunFailed(RuntimeError):
    """Raised when a run, a batch or a publication check did not pass."""


def require_success(outcomes: DataFrame, status_col: str = "status", ok_values=("pass", "complete")) -> None:
    """End with a failure when any row's status is not a passing one.

    For a validation verdict (``pass``/``fail``), a run summary
    (``complete``/``complete_with_failures``) or a manifest (``complete``/
    ``failed``).  Only the count of failing rows reaches the driver.
    """
    failing = outcomes.where(~F.coalesce(F.col(status_col).isin(*ok_values), F.lit(False))).count()
    if failing:
        raise RunFailed(f"{failing} row(s) did not pass")


def require_publishable(gate: DataFrame, disclose_partial_day: bool = False) -> None:
    """Refuse publication unless every check passes, or only the last day is partial and disclosed."""
    failed = {r["check"] for r in gate.where(~F.col("passed")).select("check").collect()}
    if disclose_partial_day:
        failed.discard("last_day_complete")
    if failed:
        raise RunFailed("publication refused: " + ", ".join(sorted(failed)))
