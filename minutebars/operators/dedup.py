"""Keep the last row per key.

Spark has no arrival order, so every source carries explicit precedence
columns (file path and row position, list position, receipt time) and this
is the one place that resolves duplicates.  ``row_number() == 1`` lets Spark
insert a partial WindowGroupLimit before the shuffle, so a key repeated in
many parts is already cut to one row per map task.  That cut sorts whatever
a map task has read, so bars, which are many and seldom repeat, are moved
first and sorted once, in partitions whose size the shuffle bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per ``keys``: the one that sorts last by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_first() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def by_day(bars: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Bring bars with equal ``keys`` and day of ``time`` together, and name that day ``_day``.

    Bars of a day arrive as runs of similar rows, which compress well, and a
    heavily traded instrument still spreads over many tasks.  Windows over
    ``keys``, ``_day`` and ``time`` need no further shuffle.  All shuffle
    partitions are used, so a task sorts no more than its share.
    """
    n = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bars.withColumn("_day", F.to_date(time)).repartition(n, *keys, "_day")


def keep_last_bar(bars: DataFrame, keys: Sequence[str], time: str, order: Sequence[str]) -> DataFrame:
    """One whole row per ``keys`` and ``time``: the one that sorts last by ``order``."""
    return keep_last(by_day(bars, keys, time), [*keys, "_day", time], order).drop("_day")
