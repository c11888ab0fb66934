"""Compare the terminal's own five-minute and daily bars with stored minutes rolled up to the same periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions.codes import split_ts_code
from minutebars.functions.dates import ts_from_14
from minutebars.functions.numeric import round_half_even
from minutebars.operators.dedup import keep_last
from minutebars.operators.ingest import LOT_SIZE, empty_answer
from minutebars.operators.resample import resample_bars
from minutebars.operators.snapshot import KEY, TOLERANCE
from minutebars.schemas import PRICE_COLUMNS

PERIODS = ["5m", "1d"]
BUCKET = ["period", *KEY, "bucket"]
# The terminal gives whole currency units, so smaller differences in turnover are rounding.
TURNOVER_TOLERANCE = 1.0
_VALUES = [*PRICE_COLUMNS, "volume", "turnover"]


def terminal_bars(answers: DataFrame, clipped: DataFrame) -> DataFrame:
    """Bars of the terminal in shares, one for each period, instrument and bucket: that of the latest answer."""
    symbol, exchange = split_ts_code(F.col("requested_code"))
    keyed = answers.select("response_id", "received_at", "period", symbol.alias("symbol"), exchange.alias("exchange"))
    bars = keep_last(clipped.join(keyed, "response_id").withColumnRenamed("trade_time", "bucket"), BUCKET,
                     ["received_at", "response_id", "pos"])
    number = lambda c, scale: round_half_even(F.coalesce(F.col(c), F.lit(0.0)) * scale)
    return bars.select(*BUCKET, *PRICE_COLUMNS, number("volume", LOT_SIZE).alias("volume"), number("amount", 1).cast("double").alias("turnover"))


def used_ranges(answers: DataFrame, decoded: DataFrame) -> DataFrame:
    """Requested ranges of all answers that could be decoded, day by day."""
    usable = F.col("accepted") & (F.col("_decoded").isNotNull() | empty_answer())
    symbol, exchange = split_ts_code(F.col("requested_code"))
    ranges = answers.join(decoded.select("response_id", F.lit(True).alias("_decoded")).distinct(), "response_id", "left").where(usable).select(
        "period", symbol.alias("symbol"), exchange.alias("exchange"),
        ts_from_14(F.col("requested_start")).alias("_start"), ts_from_14(F.col("requested_end")).alias("_end")).distinct()
    days = F.sequence(F.to_date("_start"), F.to_date("_end"))
    return ranges.where("_start <= _end").select("*", F.explode(days).alias("_day"))


def rolled_up(minutes: DataFrame) -> DataFrame:
    """Stored minutes as bars of both periods; a day's bucket is its midnight."""
    five = resample_bars(minutes, "5m").select(F.lit("5m").alias("period"), *KEY, "bucket", *_VALUES)
    daily = resample_bars(minutes, "1d").select(
        F.lit("1d").alias("period"), *KEY, F.col("trade_date").cast("timestamp_ntz").alias("bucket"), *_VALUES)
    return five.unionByName(daily)


def check_terminal_rollups(terminal: DataFrame, ranges: DataFrame, stored: DataFrame) -> DataFrame:
    """Outcome of every bucket that the terminal or, inside an answered range, the snapshot has a bar for.

    ``terminal_only``: minutes are missing.  ``stored_only``: the terminal has no such bar.  ``changed``: a price,
    the turnover or the volume differs, or a volume is unknown.  Else ``match``.
    """
    inside = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("period", *KEY)]
    inside += [F.to_date("s.bucket") == F.col("r._day"), F.col("s.bucket").between(F.col("r._start"), F.col("r._end"))]
    asked = stored.alias("s").join(ranges.alias("r"), inside, "left_semi")
    sides = [side.select(*BUCKET, F.struct(*_VALUES).alias(name)) for side, name in ((terminal, "t"), (asked, "s"))]

    def apart(column: str, tolerance: float, strict: bool = True):
        gap = F.abs(F.col(f"t.{column}") - F.col(f"s.{column}"))
        return F.coalesce(gap > tolerance if strict else gap >= tolerance, F.lit(False))

    changed = apart("turnover", TURNOVER_TOLERANCE, strict=False) | ~F.coalesce(F.col("t.volume") == F.col("s.volume"), F.lit(False))
    for column in PRICE_COLUMNS:
        changed = changed | apart(column, TOLERANCE)
    outcome = F.when(F.col("s").isNull(), "terminal_only").when(F.col("t").isNull(), "stored_only").when(changed, "changed").otherwise("match")
    return sides[0].join(sides[1], BUCKET, "full_outer").select(
        *BUCKET, outcome.alias("outcome"), F.col("t.close").alias("terminal_close"), F.col("s.close").alias("stored_close"),
        F.col("t.volume").alias("terminal_volume"), F.col("s.volume").alias("stored_volume"))
