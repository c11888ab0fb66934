"""Queries over the raw layer (``raw_bars``) and the published snapshot (``minute_bars``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.functions.plan import spread
from minutebars.operators import ingest, parts, quality, research, resample, rollups, snapshot
from minutebars.session import materialize
from minutebars.sources.tables import read_table, read_with_stored_order


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.scan_raw_parts(read_table(spark, data_dir, "raw_bars"))


def _compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.compact_parts(_scanned(spark, data_dir))


def stored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published snapshot with the stored position of every row."""
    return read_with_stored_order(spark, data_dir, "minute_bars")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with duplicates collapsed to the row last in stored order."""
    return snapshot.latest_stored(stored_snapshot(spark, data_dir))


def scan_raw_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar with its instrument from the part's folder name."""
    return _scanned(spark, data_dir)


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published snapshot, whole, with NaN as NULL."""
    return snapshot.clean_snapshot(read_table(spark, data_dir, "minute_bars"))


def to_public_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars renamed and cast to the public schema."""
    return snapshot.to_public_bars(read_table(spark, data_dir, "raw_bars"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arriving raw row per instrument code and minute."""
    return snapshot.dedup_keep_last(read_table(spark, data_dir, "raw_bars"))


def compact_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's duplicate-free public series rebuilt from its raw parts."""
    return _compacted(spark, data_dir)


def overlap_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and rebuilt bars paired per minute, flagged when changed."""
    return snapshot.overlap_diff(read_table(spark, data_dir, "minute_bars"), _compacted(spark, data_dir))


def overlay_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after upserting all rebuilt bars."""
    return snapshot.overlay_parts(stored_snapshot(spark, data_dir), _scanned(spark, data_dir))


def overlay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per touched instrument: the counts of an overlay of all rebuilt bars, which are written once."""
    incoming = materialize(_compacted(spark, data_dir), "rebuilt_bars")
    return snapshot.overlay_stats(read_table(spark, data_dir, "minute_bars"), incoming)


def instrument_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input files, records, duplicates and time bounds per rebuilt instrument."""
    scanned = _scanned(spark, data_dir)
    return snapshot.instrument_profile(scanned)


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of an incremental build: published instruments are reused."""
    scanned = _scanned(spark, data_dir)
    published = read_table(spark, data_dir, "minute_bars")
    return snapshot.incremental_build(scanned, published)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against published layer per instrument."""
    return snapshot.reconcile_layers(_compacted(spark, data_dir), latest_snapshot(spark, data_dir))


def build_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw instrument folders that cannot be rebuilt."""
    return quality.build_failures(read_table(spark, data_dir, "raw_bars"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footer-level inventory of every raw part file."""
    return quality.file_inventory(read_table(spark, data_dir, "raw_bars"))


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of part files whose time does not increase in stored order."""
    return quality.order_violations(read_table(spark, data_dir, "raw_bars"))


def sample_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced sample rows of every part file."""
    return quality.sample_evenly(read_table(spark, data_dir, "raw_bars"))


def check_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible, off-session and repeated bars per published instrument."""
    return quality.check_bar_quality(read_table(spark, data_dir, "minute_bars"))


def resample_bars_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars, closed and labelled on the right."""
    return resample.resample_bars(latest_snapshot(spark, data_dir), "5m")


def resample_bars_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars by wall-clock date."""
    return resample.resample_bars(latest_snapshot(spark, data_dir), "1d")




def part_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw parts whose requested ranges overlap, and how many minutes each later one rewrites."""
    return parts.part_overlap_report(_scanned(spark, data_dir))


def snapshot_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw part, or the history before any, supplies how many published minutes."""
    return parts.snapshot_provenance(read_table(spark, data_dir, "minute_bars"), _scanned(spark, data_dir))


def check_terminal_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the terminal's coarser bars differ from stored minutes."""
    rows = read_table(spark, data_dir, "period_responses").where(F.col("period").isin(rollups.PERIODS))
    answers = materialize(ingest.scan_responses(spread(rows)).drop("body"), "period_answers")
    decoded = materialize(ingest.decode_bars(answers), "period_bars")
    return rollups.check_terminal_rollups(
        rollups.terminal_bars(answers, ingest.clip_to_range(decoded, answers)), rollups.used_ranges(answers, decoded),
        rollups.rolled_up(latest_snapshot(spark, data_dir)))


def check_volume_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which volume is in lots or was converted twice, in both layers."""
    return research.check_volume_units({"raw": _compacted(spark, data_dir), "public": latest_snapshot(spark, data_dir)})


def sector_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily equal-weighted index of every sector."""
    return research.sector_indices(read_table(spark, data_dir, "sector_membership"), resample_bars_1d(spark, data_dir))


def session_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All instruments on one grid of session minutes."""
    return research.session_panel(latest_snapshot(spark, data_dir))
