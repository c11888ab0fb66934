"""Numeric cleaning rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value passes unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column) -> Column:
    """Round to the nearest integer with halves to even, as a long."""
    return F.rint(c).cast("long")
