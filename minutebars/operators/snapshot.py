"""Raw parts to the public snapshot: compaction, overlay and their statistics.

Precedence is data: a raw row's precedence is ``(part_file, row_pos)`` in
byte order, a stored snapshot row's is ``(_src_file, _src_row)``, and an
incoming rebuilt row beats any stored row.  Every deduplication keys on the
full ``(symbol, exchange, timestamp)``, so a heavily traded instrument
spreads over many reduce tasks instead of one.  Per-instrument figures are
partial aggregates, which combine on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions.codes import alias_exchange, split_ts_code
from minutebars.functions.numeric import nan_to_null
from minutebars.functions.text import before_last, strip
from minutebars.operators.dedup import keep_last, keep_last_bar
from minutebars.schemas import PRICE_COLUMNS, PUBLIC_COLUMNS
from minutebars.session import materialize
from minutebars.sources.store import STORED_ORDER, by_stored_range

KEY = ["symbol", "exchange"]
BAR_KEY = KEY + ["timestamp"]
# Largest absolute difference of a price or turnover that is not a change.
TOLERANCE = 1e-7


def part_directory(part_file: Column) -> Column:
    """The part file's folder: everything before the last ``/``."""
    return before_last(part_file, "/")


def part_folder_key(part_file: Column) -> tuple[Column, Column]:
    """Symbol and exchange named by a part's folder (``<symbol>_<exchange>``).

    The folder's last segment splits at its last underscore; the exchange
    is trimmed, upper-cased and aliased, and neither half is checked.  Only
    ``substring_index`` arithmetic runs per row.
    """
    folder = F.substring_index(part_directory(part_file), "/", -1)
    symbol = before_last(folder, "_")
    exchange = F.when(
        F.instr(folder, "_") > 0, alias_exchange(F.upper(strip(F.substring_index(folder, "_", -1))))
    ).when(folder.isNotNull(), F.lit(""))
    return symbol, exchange


def scan_raw_parts(raw: DataFrame) -> DataFrame:
    """Every raw bar with its instrument taken from the part's folder name."""
    symbol, exchange = part_folder_key(F.col("part_file"))
    return raw.select(
        symbol.alias("symbol"),
        exchange.alias("exchange"),
        "part_file",
        "row_pos",
        "trade_time",
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "vol",
        "amount",
    )


def raw_to_public(scanned: DataFrame) -> DataFrame:
    """Public columns of scanned raw bars, keeping their precedence columns."""
    return scanned.select(
        "symbol",
        "exchange",
        F.col("trade_time").alias("timestamp"),
        *PRICE_COLUMNS,
        F.col("vol").alias("volume"),
        F.col("amount").cast("double").alias("turnover"),
        "part_file",
        "row_pos",
    )


def to_public_bars(raw: DataFrame) -> DataFrame:
    """Rename and cast raw bars to the public schema; units are not converted again."""
    symbol, exchange = split_ts_code(F.col("ts_code"))
    return raw.select(
        "part_file",
        "row_pos",
        symbol.alias("symbol"),
        exchange.alias("exchange"),
        F.col("trade_time").alias("timestamp"),
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.col("vol").alias("volume"),
        F.col("amount").cast("double").alias("turnover"),
    )


# Columns of a deduplicated raw row: its key first, then where it came from, then its values.
DEDUP_COLUMNS = ["ts_code", "trade_time", "part_file", "row_pos", "asset", "name", "open", "close", "high",
                 "low", "vol", "amount", "trade_date"]


def dedup_keep_last(raw: DataFrame) -> DataFrame:
    """The last raw row per (ts_code, trade_time) by part file, then row position."""
    return keep_last_bar(raw, ["ts_code"], "trade_time", ["part_file", "row_pos"]).select(*DEDUP_COLUMNS)


def compact_parts(scanned: DataFrame, ranged: bool = False) -> DataFrame:
    """One duplicate-free public row per instrument and minute from all raw parts.

    With ``ranged`` the rows come with their ``month`` and in the order in which a snapshot stores them, so that
    bars are moved and sorted once for both.
    """
    public = raw_to_public(scanned)
    if ranged:
        return keep_last(by_stored_range(public), STORED_ORDER, ["part_file", "row_pos"]).select(*PUBLIC_COLUMNS, "month")
    return keep_last_bar(public, KEY, "timestamp", ["part_file", "row_pos"]).select(*PUBLIC_COLUMNS)


def clean_snapshot(snapshot: DataFrame) -> DataFrame:
    """Stored snapshot rows with NaN as NULL; other columns pass unchanged."""
    cols = [nan_to_null(F.col(c)).alias(c) if c in PRICE_COLUMNS + ["turnover"] else F.col(c)
            for c in snapshot.columns]
    return snapshot.select(*cols)


def latest_stored(snapshot: DataFrame) -> DataFrame:
    """The snapshot with duplicates collapsed to the row last in stored order."""
    return keep_last_bar(clean_snapshot(snapshot), KEY, "timestamp", ["_src_file", "_src_row"]).select(*PUBLIC_COLUMNS)


def changed_expr(prefix_a: str, prefix_b: str) -> Column:
    """True when a pair of bars differs beyond tolerance.

    A price or turnover changes when both sides are non-null and differ by
    more than the tolerance; volume changes when it is unequal or NULL on
    either side.
    """
    diffs = []
    for c in PRICE_COLUMNS + ["turnover"]:
        a, b = F.col(f"{prefix_a}{c}"), F.col(f"{prefix_b}{c}")
        diffs.append(F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False)))
    va, vb = F.col(f"{prefix_a}volume"), F.col(f"{prefix_b}volume")
    diffs.append(va.isNull() | vb.isNull() | (va != vb))
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*BAR_KEY, *[F.col(c).alias(prefix + c) for c in df.columns if c not in BAR_KEY])


def overlap_diff(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing and incoming bars paired on instrument and minute, flagged when changed.

    An existing duplicate pairs once per copy.  AQE's skew join splits a
    minute with very many stored copies across tasks.
    """
    old = _prefixed(clean_snapshot(existing).select(*PUBLIC_COLUMNS), "o_")
    new = _prefixed(incoming.select(*PUBLIC_COLUMNS), "n_")
    return old.join(new, BAR_KEY).select(*BAR_KEY, changed_expr("o_", "n_").alias("changed"))


def touched_instruments(incoming: DataFrame) -> DataFrame:
    """Instruments with incoming rows; one row each, so AQE broadcasts it by its measured size."""
    return incoming.select(*KEY).distinct()


def overlay_snapshot(existing: DataFrame, incoming: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Upsert incoming bars: incoming wins per minute, nothing is deleted.

    ``existing`` carries ``_src_file`` and ``_src_row``.  Instruments without
    incoming rows are returned exactly as stored, duplicates included; for
    the others, each minute keeps the incoming row if any, else the stored
    row that is last in stored order.  Applying the same rows twice gives
    the same result.  ``touched`` (the instruments of ``incoming``) can be
    given when a cheaper source of the same keys exists, such as the key
    columns of the raw parts that ``incoming`` was compacted from.
    """
    stored = clean_snapshot(existing)
    touched = touched if touched is not None else touched_instruments(incoming)
    untouched = stored.join(touched, KEY, "left_anti").select(*PUBLIC_COLUMNS)
    candidates = stored.join(touched, KEY, "left_semi").select(
        *PUBLIC_COLUMNS, F.lit(0).alias("_side"), "_src_file", "_src_row"
    ).unionByName(
        incoming.select(
            *PUBLIC_COLUMNS,
            F.lit(1).alias("_side"),
            F.lit("").alias("_src_file"),
            F.lit(0).cast("long").alias("_src_row"),
        )
    )
    merged = keep_last_bar(candidates, KEY, "timestamp", ["_side", "_src_file", "_src_row"]).select(*PUBLIC_COLUMNS)
    return merged.unionByName(untouched)


def overlay_parts(existing: DataFrame, scanned: DataFrame) -> DataFrame:
    """Upsert raw parts directly: the same result as overlaying their compaction.

    Stored rows of touched instruments (precedence: stored order) and the
    raw rows (precedence: part file, then row position, above any stored
    row) go through one keep-last, so the parts are compacted and merged in
    a single shuffle instead of two.
    """
    stored = clean_snapshot(existing)
    # Written first, so that its size is known and stored bars need not move for the joins.
    touched = materialize(raw_instruments(scanned), "touched_instruments")
    untouched = stored.join(touched, KEY, "left_anti").select(*PUBLIC_COLUMNS)
    candidates = stored.join(touched, KEY, "left_semi").select(
        *PUBLIC_COLUMNS, F.lit(0).alias("_side"), "_src_file", "_src_row"
    ).unionByName(
        raw_to_public(scanned).select(
            *PUBLIC_COLUMNS, F.lit(1).alias("_side"), F.col("part_file").alias("_src_file"),
            F.col("row_pos").alias("_src_row"),
        )
    )
    merged = keep_last_bar(candidates, KEY, "timestamp", ["_side", "_src_file", "_src_row"]).select(*PUBLIC_COLUMNS)
    return merged.unionByName(untouched)


def overlay_stats(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per instrument of ``incoming``: rows before and after an overlay, added, deduplicated, overlaps, changes.

    The rows after the overlay are counted without performing it: every
    incoming minute, and every stored minute without an incoming bar.  Stored
    bars are joined to incoming ones once and counted per minute on the same
    partitioning, then per instrument.  ``incoming`` has one row a minute and is
    read twice, so pass a stored table.
    """
    arriving = incoming.groupBy(*KEY).agg(F.count(F.lit(1)).alias("incoming"))
    stored = _prefixed(clean_snapshot(existing).select(*PUBLIC_COLUMNS).join(arriving, KEY, "left_semi"), "o_")
    bars = _prefixed(incoming.select(*PUBLIC_COLUMNS), "n_").withColumn("_paired", F.lit(True))
    paired = F.col("_paired").isNotNull()
    minutes = stored.join(bars, BAR_KEY, "left").groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.count_if(paired).alias("_pairs"),
        F.count_if(paired & changed_expr("o_", "n_")).alias("_changed"),
    )
    counts = minutes.groupBy(*KEY).agg(
        F.sum("_copies").alias("_before"), F.count_if(F.col("_pairs") == 0).alias("_remaining"),
        F.sum("_pairs").alias("_overlaps"), F.sum("_changed").alias("_changes"),
    )
    before, remaining, overlaps, changes = (
        F.coalesce(F.col(c), F.lit(0)) for c in ("_before", "_remaining", "_overlaps", "_changes"))
    after = F.col("incoming") + remaining
    return arriving.join(counts, KEY, "left").select(
        *KEY, before.alias("rows_before"), "incoming", after.alias("rows_after"), (after - before).alias("rows_added"),
        (before + F.col("incoming") - after).alias("deduplicated"), overlaps.alias("overlap_rows"),
        changes.alias("changed_overlap_rows"),
    )


def raw_instruments(scanned: DataFrame) -> DataFrame:
    """Instruments present in scanned raw parts, from the key columns alone."""
    return scanned.select(*KEY).distinct()


def input_files(scanned: DataFrame) -> DataFrame:
    """Distinct part files per instrument (two-level: distinct, then count)."""
    return scanned.select(*KEY, "part_file").distinct().groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("input_files")
    )


def instrument_profile(scanned: DataFrame) -> DataFrame:
    """Per rebuilt instrument: input files, records kept, duplicates removed, time bounds.

    One record is kept for each minute, so rows are counted by minute and no bar is ranked.
    """
    minutes = scanned.groupBy(*KEY, "trade_time").agg(F.count(F.lit(1)).alias("_rows"))
    kept = minutes.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"), (F.sum("_rows") - F.count(F.lit(1))).alias("duplicate_records_removed"),
        F.min("trade_time").alias("first_timestamp"), F.max("trade_time").alias("last_timestamp"))
    return input_files(scanned).join(kept, KEY).select(
        *KEY, "input_files", "records", "duplicate_records_removed", "first_timestamp", "last_timestamp")


def incremental_build(scanned: DataFrame, published: DataFrame) -> DataFrame:
    """Profile every raw instrument; published ones are reused, not rebuilt, so only their files are counted."""
    stored = published.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    reused = input_files(scanned).join(stored, KEY).withColumns(
        {"reused": F.lit(True), "duplicate_records_removed": F.lit(0).cast("long")})
    built = instrument_profile(scanned.join(published.select(*KEY).distinct(), KEY, "left_anti")).withColumn("reused", F.lit(False))
    return reused.unionByName(built).select(
        *KEY, "reused", "input_files", "records", "duplicate_records_removed", "first_timestamp", "last_timestamp")


def reconcile_layers(compacted: DataFrame, public_latest: DataFrame) -> DataFrame:
    """Per instrument on either side: counts, shared and changed minutes, time bounds."""
    raw = _prefixed(compacted.select(*PUBLIC_COLUMNS), "r_").withColumn("_r", F.lit(True))
    pub = _prefixed(public_latest.select(*PUBLIC_COLUMNS), "p_").withColumn("_p", F.lit(True))
    both = raw.join(pub, BAR_KEY, "full_outer")
    in_raw = F.col("_r").isNotNull()
    in_pub = F.col("_p").isNotNull()
    shared = in_raw & in_pub
    return both.groupBy(*KEY).agg(
        F.count_if(in_raw).cast("long").alias("raw_rows"),
        F.count_if(in_pub).cast("long").alias("public_rows"),
        F.count_if(shared).cast("long").alias("both_rows"),
        F.count_if(in_raw & ~in_pub).cast("long").alias("raw_only"),
        F.count_if(~in_raw & in_pub).cast("long").alias("public_only"),
        F.count_if(shared & changed_expr("r_", "p_")).cast("long").alias("changed_rows"),
        F.min(F.when(in_raw, F.col("timestamp"))).alias("raw_first"),
        F.max(F.when(in_raw, F.col("timestamp"))).alias("raw_last"),
        F.min(F.when(in_pub, F.col("timestamp"))).alias("public_first"),
        F.max(F.when(in_pub, F.col("timestamp"))).alias("public_last"),
    )
