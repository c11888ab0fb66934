"""Compare the trading calendars of exchanges with the days on which their instruments traded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions.codes import alias_exchange
from minutebars.functions.text import strip
from minutebars.operators.dedup import keep_last
from minutebars.sources.calendar import load_calendar


def exchange_dates(documents: DataFrame) -> DataFrame:
    """Trading dates of each exchange's latest calendar document."""
    exchange = alias_exchange(F.upper(strip(F.col("exchange"))))
    latest = keep_last(documents.withColumn("exchange", exchange), ["exchange"], ["doc_id"])
    dates = load_calendar(latest).where("trade_date IS NOT NULL").select("doc_id", "trade_date")
    return dates.join(latest.select("doc_id", "exchange"), "doc_id").select("exchange", "trade_date")


def check_exchange_calendars(documents: DataFrame, days: DataFrame) -> DataFrame:
    """Days on which an exchange's calendar and its bars disagree.

    ``days`` has the days on which each instrument has a bar.  ``no_bars``: a calendar day between the
    exchange's first and last traded day without any bar, so a day that was lost for the whole market or is wrong in the calendar.
    ``not_in_calendar``: a traded day that the calendar lacks.  An exchange without a usable calendar has one
    row, ``no_calendar``.
    """
    dates = exchange_dates(documents).withColumn("_planned", F.lit(True))
    traded = days.groupBy("exchange", "trade_date").agg(F.count_distinct("symbol").alias("instruments"))
    exchanges = days.groupBy("exchange").agg(F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"),
                                             F.count_distinct("symbol").alias("_symbols"))
    known = dates.select("exchange").distinct()
    both = traded.join(dates, ["exchange", "trade_date"], "full_outer").join(exchanges, "exchange").join(known, "exchange", "left_semi")
    finding = (F.when(F.col("_planned").isNull(), "not_in_calendar")
               .when(F.col("instruments").isNull() & F.col("trade_date").between(F.col("_first"), F.col("_last")), "no_bars"))
    found = both.select("exchange", "trade_date", finding.alias("finding"), F.coalesce("instruments", F.lit(0)).alias("instruments"))
    unknown = exchanges.join(known, "exchange", "left_anti").select(
        "exchange", F.lit(None).cast("date").alias("trade_date"), F.lit("no_calendar").alias("finding"), F.col("_symbols").alias("instruments"))
    return found.where("finding IS NOT NULL").unionByName(unknown)
