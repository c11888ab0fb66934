"""Queries over export runs: manifests, receipts and raw parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.functions.dates import loose_date
from minutebars.operators import ingest, runs
from minutebars.operators.dedup import keep_last
from minutebars.plans import ingest as ingest_plans
from minutebars.plans.snapshot import reconcile_layers
from minutebars.session import materialize, scratch_dir
from minutebars.sources.sinks import write_csv_report
from minutebars.sources.tables import read_table
from minutebars.sources.universe import load_listings, load_universe


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.part_facts(read_table(spark, data_dir, "raw_bars"))


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which manifest requests a rerun may skip."""
    return runs.resume_plan(read_table(spark, data_dir, "run_manifest"),
                            read_table(spark, data_dir, "part_receipts"),
                            read_table(spark, data_dir, "raw_bars"))


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's latest run with the receipts of its parts."""
    return runs.scan_manifest(read_table(spark, data_dir, "run_manifest"),
                              read_table(spark, data_dir, "part_receipts"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and final status per export run."""
    return runs.run_summary(read_table(spark, data_dir, "run_manifest"))


def validate_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first defect and statistics of the part behind every manifest row."""
    checked = runs.validate_parts(read_table(spark, data_dir, "run_manifest"), _facts(spark, data_dir))
    return checked.drop("asset")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's validation verdict."""
    checked = runs.validate_parts(read_table(spark, data_dir, "run_manifest"), _facts(spark, data_dir))
    return runs.validation_summary(checked)


def history_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the answers say about each code's available history."""
    newest, decoded, raw = ingest_plans.raw_bars_from_answers(spark, data_dir)
    minutes = materialize(raw.select("request_id", "trade_time"), "answered_minutes")
    return runs.history_boundaries(ingest.ingest_receipts(newest, decoded, minutes), minutes)


def publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the snapshot may be published."""
    summary = validation_summary(spark, data_dir)
    return runs.publication_gate(summary, reconcile_layers(spark, data_dir),
                                 read_table(spark, data_dir, "minute_bars"))


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stock export covered the intended universe; members without a complete part are written with their state."""
    manifest = read_table(spark, data_dir, "run_manifest")
    universe = materialize(load_universe(read_table(spark, data_dir, "stock_basic")), "universe")
    write_csv_report(runs.incomplete_members(manifest, universe), scratch_dir(spark, "incomplete_members"),
                     ["requested_start", "requested_end", "ts_code"])
    return runs.export_completeness(manifest, universe)


def triage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to do about every failed export request."""
    stocks = load_listings(read_table(spark, data_dir, "stock_basic")).select(
        F.concat("symbol", F.lit("."), "exchange").alias("ts_code"), F.lit("stock").alias("asset"), "listing_date", "delisting_date")
    funds = keep_last(read_table(spark, data_dir, "fund_basic"), ["ts_code"], ["row_no"]).select(
        "ts_code", F.lit("etf").alias("asset"), loose_date(F.col("list_date")).alias("listing_date"),
        loose_date(F.col("delist_date")).alias("delisting_date"))
    return runs.triage_failures(read_table(spark, data_dir, "run_manifest"), stocks.unionByName(funds))
