"""Plan how to close the gaps of the snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.dates import ts_from_14
from minutebars.operators.coverage import DEFAULT_FLOOR, snapshot_end
from minutebars.operators.parts import requested_range
from minutebars.operators.snapshot import KEY

PUBLISH, REQUEST, NOTHING = "publish", "request", "none"
SESSION = (dt.time(9, 30), dt.time(15, 0))
MOST_REQUESTED_DAYS = 370


def absent_days(absent: DataFrame, calendar: DataFrame, days: DataFrame, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """Every trading day on which instruments without any bar could have had one."""
    spans = absent.select(*KEY, F.greatest("listing_date", F.lit(floor)).alias("_from"),
                          F.least(snapshot_end(days), "delisting_date").alias("_to")).where("_from <= _to")
    return spans.select(*KEY, F.explode(F.sequence("_from", "_to")).alias("trade_date")).join(calendar, "trade_date")


def answered_days(parts: DataFrame) -> DataFrame:
    """Days whose whole session lies in the requested range of one of the instrument's parts."""
    start, end = (ts_from_14(label) for label in requested_range(F.col("part_file")))
    opening, closing = (f"{t:%H%M%S}" for t in SESSION)
    first = F.to_date(start) + F.when(F.date_format(start, "HHmmss") > opening, 1).otherwise(0)
    last = F.to_date(end) - F.when(F.date_format(end, "HHmmss") < closing, 1).otherwise(0)
    spans = parts.select(*KEY, first.alias("_first"), last.alias("_last")).where("_first <= _last").distinct()
    return spans.select(*KEY, F.explode(F.sequence("_first", "_last")).alias("trade_date")).distinct()


def backfill_plan(gap_days: DataFrame, part_days: DataFrame) -> DataFrame:
    """Runs of consecutive gap days that call for the same action.

    ``gap_days`` has the instrument, ``trade_date`` and its calendar ``position``; ``part_days``
    the days on which each raw part has bars.  A day whose bars lie in the raw layer is to be
    published.  A day that was requested whole and has no bars even so needs nothing.  All others are to be requested.
    """
    raw_days = part_days.select(*KEY, "trade_date").distinct().withColumn("_held", F.lit(True))
    answered = answered_days(part_days.select(*KEY, "part_file").distinct()).withColumn("_answered", F.lit(True))
    day = [*KEY, "trade_date"]
    action = F.when(F.col("_held"), PUBLISH).when(F.col("_answered"), NOTHING).otherwise(REQUEST)
    planned = gap_days.join(raw_days, day, "left").join(answered, day, "left").select(*day, "position", action.alias("action"))
    along = Window.partitionBy(*KEY, "action").orderBy("position")
    return planned.withColumn("_run", F.col("position") - F.row_number().over(along)).groupBy(*KEY, "action", "_run").agg(
        F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"), F.count(F.lit(1)).alias("trading_days"),
    ).select(*KEY, "start_date", "end_date", "trading_days", "action")


def backfill_requests(plan: DataFrame, most_days: int = MOST_REQUESTED_DAYS) -> DataFrame:
    """Export requests for the runs to request, cut so that none spans more than ``most_days``."""
    starts = F.sequence("start_date", "end_date", F.make_interval(days=F.lit(most_days)))
    cut = plan.where(F.col("action") == REQUEST).select(*KEY, "end_date", F.explode(starts).alias("_from"))
    until = F.least(F.date_add("_from", most_days - 1), "end_date")
    return cut.select(F.concat("symbol", F.lit("."), "exchange").alias("ts_code"),
                      F.date_format("_from", "yyyyMMdd000000").alias("requested_start"),
                      F.date_format(until, "yyyyMMdd235959").alias("requested_end"))
