"""How raw parts of one instrument relate: overlapping requests, rewritten minutes and what each part still supplies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.operators.snapshot import BAR_KEY, KEY

PRIOR_HISTORY = "prior_history"
_LABELS = r"_([0-9]{14})_([0-9]{14})[^/]*\z"


def requested_range(part_file: Column) -> tuple[Column, Column]:
    """First and last requested time of a part from the two 14-digit labels in its file name; NULL without them."""
    return F.nullif(F.regexp_extract(part_file, _LABELS, 1), F.lit("")), F.nullif(F.regexp_extract(part_file, _LABELS, 2), F.lit(""))


def part_files(scanned: DataFrame) -> DataFrame:
    """Each part with its instrument and requested range."""
    start, end = requested_range(F.col("part_file"))
    return scanned.select(*KEY, "part_file").distinct().withColumns({"requested_start": start, "requested_end": end})


def _counted_up_to(parts: DataFrame, counted: str, limit: str, inclusive: bool, name: str) -> DataFrame:
    """For every part the number of parts of its instrument whose ``counted`` bound lies up to its ``limit`` bound.

    Bounds of both kinds are sorted together and counted on the way, so no two parts are ever paired.
    """
    marks = parts.select(*KEY, "part_file", F.inline(F.array(
        F.struct(F.col(counted).alias("at"), F.lit(1).alias("counts")), F.struct(F.col(limit).alias("at"), F.lit(0).alias("counts")))))
    tie = F.col("counts").desc() if inclusive else F.col("counts").asc()
    running = Window.partitionBy(*KEY).orderBy("at", tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marks.withColumn(name, F.sum("counts").over(running)).where("counts = 0").select("part_file", name)


def part_overlap_report(scanned: DataFrame) -> DataFrame:
    """Parts whose requested range overlaps that of another part of their instrument.

    ``overlapping_parts`` counts those others: all that start up to this part's end, less all that end before its
    start.  ``rewritten_minutes`` are this part's minutes that a part earlier in byte order holds
    too.  Parts without a range in their name, or with one that ends before it starts, overlap none but can be the earlier part.
    """
    ranged = part_files(scanned).where("requested_start <= requested_end")
    overlapping = (
        ranged.join(_counted_up_to(ranged, "requested_start", "requested_end", True, "_started"), "part_file")
        .join(_counted_up_to(ranged, "requested_end", "requested_start", False, "_ended"), "part_file")
        .withColumn("overlapping_parts", F.col("_started") - F.col("_ended") - 1).where("overlapping_parts > 0")
    )
    holders = scanned.select(*KEY, "trade_time", "part_file").distinct()
    first = F.min("part_file").over(Window.partitionBy(*KEY, "trade_time"))
    rewritten = holders.withColumn("_first", first).groupBy("part_file").agg(
        F.count_if(F.col("part_file") > F.col("_first")).alias("rewritten_minutes"))
    return overlapping.join(rewritten, "part_file").select(
        *KEY, "part_file", "requested_start", "requested_end", "overlapping_parts", "rewritten_minutes")


def snapshot_provenance(bars: DataFrame, scanned: DataFrame) -> DataFrame:
    """Minutes of the overlaid snapshot by the raw part that supplies them, or by the history from before any part.

    The last part in byte order supplies a minute.  Parts that later ones have replaced altogether are listed with no
    minutes.
    """
    held = scanned.select(*KEY, F.col("trade_time").alias("timestamp"), "part_file").unionByName(
        bars.select(*BAR_KEY, F.lit(None).cast("string").alias("part_file")))
    minutes = held.groupBy(*BAR_KEY).agg(F.coalesce(F.max("part_file"), F.lit(PRIOR_HISTORY)).alias("source"))
    supplied = minutes.select(*KEY, "source", "timestamp", F.lit(1).alias("_minute")).unionByName(
        scanned.select(*KEY, F.col("part_file").alias("source")).distinct()
        .withColumns({"timestamp": F.lit(None).cast("timestamp_ntz"), "_minute": F.lit(0)}))
    return supplied.groupBy(*KEY, "source").agg(
        F.sum("_minute").alias("minutes"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
