"""Queries over dropped request files (``commands``) answered from the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.operators import requests as req
from minutebars.plans.snapshot import stored_snapshot
from minutebars.sources.tables import read_table


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.validate_requests(read_table(spark, data_dir, "commands"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request file normalized, or the first reason it is refused."""
    return _validated(spark, data_dir).drop("sector")


def split_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """History requests cut into windows within the span limit."""
    return req.split_requests(req.history_requests(_validated(spark, data_dir), allow_too_long=True))


def query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars answering every valid history request."""
    requests = req.history_requests(_validated(spark, data_dir))
    return req.answer_history(requests, stored_snapshot(spark, data_dir))


def long_history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """History requests of any length, answered window by window and merged.

    Each window is answered on its own; a bar is kept once per request.
    """
    requests = req.history_requests(_validated(spark, data_dir), allow_too_long=True)
    windows = req.split_requests(requests).join(
        requests.select("file_name", "period"), "file_name"
    )
    answers = req.answer_history(windows, stored_snapshot(spark, data_dir), ["file_name", "id", "window"])
    return answers.dropDuplicates(["file_name", "trade_time"]).drop("window")


def sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member codes and counts of every valid sector request."""
    validated = _validated(spark, data_dir)
    universe_requests = validated.where((F.col("action") == "universe") & F.col("error").isNull())
    return req.sector_members(universe_requests, read_table(spark, data_dir, "sector_membership"))
