"""Instrument universes: the ETF list, listing statuses, slices and code lists.

Universe files are dimensions (one row per listed instrument), small next
to the bars, but every job here is still a plain distributed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions.codes import parse_code
from minutebars.functions.plan import global_position
from minutebars.functions.text import text_or_empty
from minutebars.operators.dedup import keep_last

# Basis recorded for an ETF chosen from the active list, or by its name.
BASIS_ACTIVE = "active_etf_manifest+fund_basic"
BASIS_NAME = "fund_basic_name_contains_etf"
# Suffixes of the exchanges ETFs trade on.
ETF_SUFFIXES = (".SH", ".SZ")


def listing_status(list_date, delist_date, as_of: str):
    """``P`` when listed after ``as_of``, else ``D`` when delisted by it, else ``L``.

    Dates are compared as text; NULL counts as blank.
    """
    ld = text_or_empty(list_date)
    dd = text_or_empty(delist_date)
    return (
        F.when((ld != "") & (ld > F.lit(as_of)), F.lit("P"))
        .when((dd != "") & (dd <= F.lit(as_of)), F.lit("D"))
        .otherwise(F.lit("L"))
    )


def fund_statuses(fund_basic: DataFrame, as_of: str) -> DataFrame:
    """Listing status of every fund row as of a day."""
    return fund_basic.select(
        "row_no", "ts_code", listing_status(F.col("list_date"), F.col("delist_date"), as_of).alias("status")
    )


def etf_universe(fund_basic: DataFrame, active_etfs: DataFrame, as_of: str) -> DataFrame:
    """The ETF universe: funds on the active list or named like an ETF.

    A fund is kept when its code is on the active list, or when its name
    contains ``ETF`` but not ``ETF联接`` (a feeder fund), ignoring case, and
    it has a listing date; its code must end in ``.SH`` or ``.SZ``.  The
    last row per code wins; the active list's last name for the code
    overrides a blank-free name.
    """
    funds = fund_basic.select(
        "row_no",
        text_or_empty(F.col("ts_code")).alias("ts_code"),
        text_or_empty(F.col("name")).alias("name"),
        text_or_empty(F.col("list_date")).alias("list_date"),
        text_or_empty(F.col("delist_date")).alias("delist_date"),
    )
    active = keep_last(
        active_etfs.select(text_or_empty(F.col("ts_code")).alias("ts_code"),
                           text_or_empty(F.col("name")).alias("_active_name"), "row_no"),
        ["ts_code"],
        ["row_no"],
    ).select("ts_code", "_active_name", F.lit(True).alias("_active"))
    upper_name = F.upper(F.col("name"))
    by_name = (
        upper_name.contains("ETF") & ~upper_name.contains("ETF联接") & (F.col("list_date") != "")
    )
    joined = funds.join(active, "ts_code", "left")
    is_active = F.coalesce(F.col("_active"), F.lit(False))
    kept = joined.where(
        (is_active | by_name) & (F.col("ts_code").endswith(ETF_SUFFIXES[0]) | F.col("ts_code").endswith(ETF_SUFFIXES[1]))
    )
    kept = keep_last(kept, ["ts_code"], ["row_no"])
    name = F.when(F.coalesce(F.col("_active_name"), F.lit("")) != "", F.col("_active_name")).otherwise(F.col("name"))
    return kept.select(
        "ts_code",
        F.substring_index("ts_code", ".", 1).alias("symbol"),
        name.alias("name"),
        "list_date",
        "delist_date",
        F.substring_index("ts_code", ".", -1).alias("exchange"),
        listing_status(F.col("list_date"), F.col("delist_date"), as_of).alias("list_status"),
        F.when(is_active, F.lit(BASIS_ACTIVE)).otherwise(F.lit(BASIS_NAME)).alias("source_basis"),
    )


def universe_counts(universe: DataFrame) -> DataFrame:
    """Total, listed, delisted and pending instruments of a universe."""
    return universe.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("list_status") == "L").cast("long").alias("listed"),
        F.count_if(F.col("list_status") == "D").cast("long").alias("delisted"),
        F.count_if(F.col("list_status") == "P").cast("long").alias("pending"),
    )


def slice_universe(universe: DataFrame, num_slices: int, index: int, limit: int | None = None) -> DataFrame:
    """A reproducible slice: codes in byte order, every ``num_slices``-th from ``index``.

    Slices for ``index`` 0..num_slices-1 partition the universe.  ``limit``
    keeps the first rows of the slice; 0 keeps none, ``None`` keeps all.
    """
    if num_slices < 1:
        raise ValueError("num_slices must be at least 1")
    if not 0 <= index < num_slices:
        raise ValueError("index must be in [0, num_slices)")
    ranked = global_position(universe.select("ts_code", "symbol", "exchange", "name"), ["ts_code"], "_pos")
    chosen = ranked.where(F.pmod(F.col("_pos"), F.lit(num_slices)) == index)
    if limit is not None:
        chosen = chosen.where(F.floor(F.col("_pos") / num_slices) < limit)
    return chosen.drop("_pos")


def distinct_codes(codes: DataFrame, column: str = "ts_code") -> DataFrame:
    """The distinct canonical codes of an explicit list.  The job fails if any code is NULL or invalid."""
    parsed = parse_code(F.col(column))
    valid = F.when(parsed["ts_code"].isNull(), F.raise_error(F.lit("invalid instrument code"))).otherwise(parsed["ts_code"])
    return codes.select(valid.alias("ts_code"), parsed["symbol"].alias("symbol"),
                        parsed["exchange"].alias("exchange")).distinct()
