"""Queries over saved terminal answers (``responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.functions.plan import spread
from minutebars.operators import ingest
from minutebars.sources.tables import read_table


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.scan_responses(spread(read_table(spark, data_dir, "responses")))


def raw_bars_from_answers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Newest answers, their decoded bars and the resulting raw bars."""
    newest_rows = ingest.newest_responses(read_table(spark, data_dir, "responses"))
    lookup = newest_rows.drop("body")
    newest = ingest.scan_responses(spread(newest_rows))
    decoded = ingest.decode_bars(newest)
    clipped = ingest.clip_to_range(decoded, lookup)
    return newest, decoded, ingest.to_raw_bars(lookup, clipped)


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved answer, accepted or rejected with the reason."""
    return _scanned(spark, data_dir).drop("_bars", "code", "requested_start", "requested_end",
                                          "received_at", "body")


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per bar of every accepted answer."""
    return ingest.decode_bars(_scanned(spark, data_dir))


def clip_to_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded bars inside their request's range."""
    scanned = _scanned(spark, data_dir)
    return ingest.clip_to_range(ingest.decode_bars(scanned),
                                read_table(spark, data_dir, "responses").drop("body"))


def to_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars of each request's newest answer."""
    return raw_bars_from_answers(spark, data_dir)[2]


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per export request."""
    newest, decoded, raw = raw_bars_from_answers(spark, data_dir)
    return ingest.ingest_receipts(newest, decoded, raw)
