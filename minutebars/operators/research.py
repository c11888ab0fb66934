"""Tables for research on stored bars: sector indices, a regular minute panel and a check of volume units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.text import strip
from minutebars.operators.snapshot import BAR_KEY, KEY
from minutebars.schemas import PRICE_COLUMNS

BASE_LEVEL = 1000.0
# Minutes of a day's session, counted from midnight: the opening bar, the morning and the afternoon.
SESSION_MINUTES = [9 * 60 + 30, *range(9 * 60 + 31, 11 * 60 + 31), *range(13 * 60 + 1, 15 * 60 + 1)]
# Turnover for each unit of price times volume, by what the volume is counted in.
UNITS = {"shares": (0.5, 2.0), "lots": (50.0, 200.0), "converted_twice": (0.005, 0.02)}


def check_volume_units(layers: dict[str, DataFrame]) -> DataFrame:
    """What each instrument's volume is counted in, by layer and day, judged by turnover over price times volume."""
    close, volume, turnover = F.col("close"), F.col("volume"), F.col("turnover")
    usable = F.coalesce((close > 0) & (volume > 0) & (turnover > 0), F.lit(False))
    found = None
    for name, bars in layers.items():
        days = bars.groupBy(F.lit(name).alias("layer"), *KEY, F.to_date("timestamp").alias("trade_date")).agg(
            F.count_if(usable).alias("usable_bars"),
            F.try_divide(F.sum(F.when(usable, turnover)), F.sum(F.when(usable, close * volume))).alias("price_ratio"))
        found = days if found is None else found.unionByName(days)
    unit = F
    for name, bounds in UNITS.items():
        unit = unit.when(F.col("price_ratio").between(*bounds), name)
    return found.withColumn("unit", unit.otherwise("unclear"))


def sector_indices(membership: DataFrame, daily: DataFrame) -> DataFrame:
    """An index of every sector in which each member that traded counts the same.

    A member's ratio compares its close with its last one, however long ago.  The index moves by the mean ratio of each
    day.  Windows run over days of one instrument or one sector only.
    """
    members = membership.select("sector", F.upper(strip(F.col("ts_code"))).alias("ts_code")).where("ts_code IS NOT NULL").distinct()
    sizes = members.groupBy("sector").agg(F.count(F.lit(1)).alias("members"))
    before = F.last("close", ignorenulls=True).over(
        Window.partitionBy(*KEY).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1))
    ratio = F.when((F.col("close") > 0) & (F.col("_before") > 0), F.col("close") / F.col("_before"))
    days = daily.withColumn("_before", before).select(
        F.concat("symbol", F.lit("."), "exchange").alias("ts_code"), "trade_date", "turnover", ratio.alias("_ratio"))
    found = days.join(members, "ts_code").groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("traded"), F.count_if(F.col("_ratio") > 1).alias("risen"), F.count_if(F.col("_ratio") < 1).alias("fallen"),
        F.sum("turnover").alias("turnover"), F.avg("_ratio").alias("mean_ratio"))
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = BASE_LEVEL * F.exp(F.coalesce(F.sum(F.log("mean_ratio")).over(so_far), F.lit(0.0)))
    return found.join(sizes, "sector").select(
        "sector", "trade_date", "members", "traded", "risen", "fallen", "turnover", "mean_ratio", level.alias("index_level"))


def session_panel(bars: DataFrame) -> DataFrame:
    """All session minutes of every day on which an instrument traded; minutes without a trade carry the last close.

    ``bars`` has one row for each instrument and minute.  Closes are carried along within a day, and from day to day on
    one row a day, so a task never needs more than a day of one instrument at once.
    """
    bars = bars.withColumn("_day", F.to_date("timestamp"))
    last = F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp")))
    days = bars.groupBy(*KEY, "_day").agg(last.alias("_last"))
    earlier = Window.partitionBy(*KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    minutes = F.explode(F.array(*map(F.lit, SESSION_MINUTES)))
    grid = days.select(*KEY, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")).select(
        *KEY, "_day", "_carried", minutes.alias("_minute")).select(
        *KEY, F.timestamp_add("MINUTE", "_minute", F.col("_day").cast("timestamp_ntz")).alias("timestamp"), "_day", "_carried")
    both = grid.join(bars.withColumn("_traded", F.lit(True)), [*BAR_KEY, "_day"], "full_outer")
    within = Window.partitionBy(*KEY, "_day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("_close", F.coalesce(F.last("close", ignorenulls=True).over(within), "_carried"))
    filled = F.col("_traded").isNull()
    in_session = (F.hour("timestamp") * 60 + F.minute("timestamp")).isin(SESSION_MINUTES) & (
        F.date_trunc("minute", "timestamp").cast("timestamp_ntz") == F.col("timestamp"))
    return both.where(in_session).select(
        *BAR_KEY, *[F.when(filled, F.col("_close")).otherwise(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.when(filled, F.lit(0)).otherwise(F.col("volume")).cast("long").alias("volume"),
        F.when(filled, F.lit(0.0)).otherwise(F.col("turnover")).alias("turnover"), filled.alias("filled"))
