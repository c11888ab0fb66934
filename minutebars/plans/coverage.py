"""Coverage queries over a dataset folder.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Inputs: the published snapshot (``minute_bars``), the
universe file (``stock_basic``) read as listings, and calendar document 1.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.operators import backfill, calendars
from minutebars.operators import coverage as cov
from minutebars.operators.snapshot import scan_raw_parts
from minutebars.session import checkpoint_dir, materialize, scratch_dir
from minutebars.sources.calendar import calendar_dates
from minutebars.sources.sinks import write_csv_report
from minutebars.sources.tables import read_table
from minutebars.sources.universe import load_listings

CALENDAR_DOC = 1


@dataclass
class CoverageFrames:
    bars: DataFrame
    listings: DataFrame
    days: DataFrame
    calendar: DataFrame
    ranges: DataFrame
    expected: DataFrame
    missing: DataFrame


def frames_of(bars: DataFrame, listings: DataFrame, supplied: DataFrame, floor: _dt.date = cov.DEFAULT_FLOOR) -> CoverageFrames:
    """The shared frames of every coverage query, from bars, listings and supplied trading days.

    The bars are read once into instrument-days; that frame and the
    calendar (at most instruments x days, never bar-sized) feed several
    branches each, so they are materialized once in the shared checkpoint
    folder instead of being recomputed per branch.  Listings and ranges are
    one row per instrument and cheap to derive again.
    """
    supplied = materialize(supplied, "calendar_supplied")
    days = materialize(cov.observed_days(bars), "observed_days")
    calendar = materialize(cov.effective_calendar(supplied, days), "effective_calendar")
    ranges = cov.expected_ranges(days, listings, floor)
    expected = cov.expected_days(ranges, calendar)
    missing = cov.missing_days(expected, days)
    return CoverageFrames(bars, listings, days, calendar, ranges, expected, missing)


def coverage_frames(spark: SparkSession, data_dir: str, floor: _dt.date = cov.DEFAULT_FLOOR,
                    bars: DataFrame | None = None) -> CoverageFrames:
    """The shared frames over a dataset folder, for its published snapshot or other ``bars``."""
    checkpoint_dir(spark)
    return frames_of(
        bars if bars is not None else read_table(spark, data_dir, "minute_bars"),
        load_listings(read_table(spark, data_dir, "stock_basic")),
        calendar_dates(read_table(spark, data_dir, "calendar_docs"), CALENDAR_DOC), floor)


def observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days on which each published instrument has a bar."""
    return cov.observed_days(read_table(spark, data_dir, "minute_bars"))


def effective_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered calendar coverage is measured against."""
    return coverage_frames(spark, data_dir).calendar


def expected_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected first and last trading day per published instrument."""
    return coverage_frames(spark, data_dir).ranges


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days in each instrument's expected range without a bar."""
    return coverage_frames(spark, data_dir).missing.select(*cov.KEY, "trade_date")


def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive trading days each instrument is missing."""
    return cov.missing_intervals(coverage_frames(spark, data_dir).missing)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-instrument coverage with expected, observed and missing days."""
    f = coverage_frames(spark, data_dir)
    return cov.coverage_report(f.bars, f.days, f.ranges, f.expected, f.calendar)


def absent_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible universe members without any published bar."""
    f = coverage_frames(spark, data_dir)
    return cov.absent_instruments(f.listings, f.days)


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the snapshot and its coverage gaps."""
    f = coverage_frames(spark, data_dir)
    report = cov.coverage_report(f.bars, f.days, f.ranges, f.expected, f.calendar)
    return cov.snapshot_summary(f.calendar, report, cov.missing_intervals(f.missing), cov.absent_instruments(f.listings, f.days))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to close every gap of the snapshot; the requests that this takes are written as export requests."""
    f = coverage_frames(spark, data_dir)
    scanned = scan_raw_parts(read_table(spark, data_dir, "raw_bars"))
    part_days = materialize(scanned.select(*cov.KEY, "part_file", F.to_date("trade_time").alias("trade_date")).distinct(), "part_days")
    absent = backfill.absent_days(cov.absent_instruments(f.listings, f.days), f.calendar, f.days)
    plan = materialize(backfill.backfill_plan(f.missing.unionByName(absent), part_days), "backfill_plan")
    write_csv_report(backfill.backfill_requests(plan), scratch_dir(spark, "backfill_requests"), ["ts_code", "requested_start"])
    return plan


def check_exchange_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where exchanges' own calendars and their bars disagree."""
    days = materialize(cov.observed_days(read_table(spark, data_dir, "minute_bars")), "observed_days")
    return calendars.check_exchange_calendars(read_table(spark, data_dir, "exchange_calendars"), days)


def coverage_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected, observed and missing instrument-days per exchange and month."""
    f = coverage_frames(spark, data_dir)
    return cov.coverage_by_exchange(f.expected, f.days)
