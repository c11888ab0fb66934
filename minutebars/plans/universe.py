"""Queries over the universe files: stock list, fund list, active ETFs, calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import universe
from minutebars.sources import calendar, universe as readers
from minutebars.sources.tables import read_table

# The day fund statuses are evaluated on.
AS_OF = "20240628"
# Slice parameters of the reproducible export slice.
SLICES, SLICE_INDEX = 4, 1


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing facts per instrument for coverage work."""
    return readers.load_listings(read_table(spark, data_dir, "stock_basic"))


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed instruments to export, one row per canonical code."""
    return readers.load_universe(read_table(spark, data_dir, "stock_basic"))


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical codes of the universe file, or why each is rejected."""
    return readers.normalize_codes(read_table(spark, data_dir, "stock_basic"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and delisting dates of the universe file as dates."""
    return readers.normalize_dates(read_table(spark, data_dir, "stock_basic"))


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading dates of every calendar document."""
    return calendar.load_calendar(read_table(spark, data_dir, "calendar_docs"))


def listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed, delisted or pending status of every fund row."""
    return universe.fund_statuses(read_table(spark, data_dir, "fund_basic"), AS_OF)


def etf_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETF universe with names, statuses and the basis of each choice."""
    return universe.etf_universe(
        read_table(spark, data_dir, "fund_basic"), read_table(spark, data_dir, "active_etfs"), AS_OF
    )


def universe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, listed, delisted and pending ETFs."""
    return universe.universe_counts(etf_universe(spark, data_dir))


def slice_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fourth listed instrument from offset one, by code."""
    return universe.slice_universe(load_universe(spark, data_dir), SLICES, SLICE_INDEX)


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical distinct codes of the active ETF list; fails if any is invalid."""
    return universe.distinct_codes(read_table(spark, data_dir, "active_etfs"))
