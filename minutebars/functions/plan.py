"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.session import materialize


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are computed exactly once per row.

    Catalyst substitutes a projected expression into every filter and
    projection that refers to it, which for a JSON parse of a large text
    means parsing it again for each reference.  Columns produced by a
    generator are not substituted, so the expressions are wrapped in a
    one-element ``inline``; the cost is a single extra row copy.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select("*", F.inline(packed))


def global_position(df: DataFrame, order: list[str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving them into one task.

    Rows are range-partitioned on ``order`` and written with the number of
    their partition, because a second run of the same partitioning may cut
    elsewhere.  Each partition counts its rows, the counts (one per partition,
    so their number is bounded by the partition count) give each partition its
    offset, and rows are numbered inside their own partition.  ``order`` should
    be unique.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "positions")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.row_number().over(inside) - 1)
        .drop("_part", "_offset")
    )


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before costly work on each, such as JSON decoding, however few files they come from."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
