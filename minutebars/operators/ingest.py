"""From saved terminal answers to raw bars and per-request outcomes.

An answer is a JSON envelope whose ``params.result`` is
``[code, [time, [field, value, ...], time, [...], ...]]``: alternating,
mixed-type lists.  They are parsed level by level as ``array<string>``
(nested lists stay JSON text) and unnested with indexed higher-order
functions, so decoding runs in the JVM row by row with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions.codes import canonical_code
from minutebars.functions.dates import ts_from_14
from minutebars.functions.numeric import round_half_even
from minutebars.functions.plan import evaluate_once
from minutebars.functions.text import is_json_object
from minutebars.operators.dedup import keep_last

ENVELOPE = (
    "struct<status:string,error:string,marker:string,"
    "params:struct<last:string,result:array<string>>>"
)
BAR_FIELDS = ["open", "high", "low", "close", "volume", "amount"]
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Shares per lot: terminal volumes are in lots of 100 shares.
LOT_SIZE = 100


def scan_responses(responses: DataFrame) -> DataFrame:
    """Classify every saved answer as accepted or rejected with a reason.

    Adds ``requested_code``, ``accepted``, ``error`` (``bad_json``,
    ``status``, ``multipart``, ``shape``, ``code``; the first that applies),
    ``items`` (length of the bar list of accepted answers) and ``_bars``
    (the bar list as JSON text, for decoding).
    """
    with_env = evaluate_once(
        responses,
        _env=F.from_json("body", ENVELOPE),
        _is_object=is_json_object(F.col("body")),
    ).withColumn("_result", F.col("_env.params.result"))
    requested = canonical_code(F.col("code"))
    answer_code = F.upper(F.try_element_at("_result", F.lit(1)))
    error = (
        F.when(~F.col("_is_object"), F.lit("bad_json"))
        .when(F.col("_env.status").isNull() | (F.col("_env.status") != "0"), F.lit("status"))
        .when(
            (F.col("_env.marker") == "true") | (F.col("_env.params.last") == "false"),
            F.lit("multipart"),
        )
        .when(F.col("_result").isNull() | (F.size("_result") != 2), F.lit("shape"))
        .when(requested.isNull() | answer_code.isNull() | (answer_code != requested), F.lit("code"))
    )
    bars = F.try_element_at("_result", F.lit(2))
    out = evaluate_once(with_env, requested_code=requested, error=error, _bars=bars)
    items = F.coalesce(F.size(F.from_json("_bars", "array<string>")), F.lit(0))
    return out.select(
        *responses.columns,
        "requested_code",
        F.col("error").isNull().alias("accepted"),
        "error",
        F.when(F.col("error").isNull(), items.cast("long")).alias("items"),
        F.when(F.col("error").isNull(), F.col("_bars")).alias("_bars"),
    )


def _bar_time(text: Column) -> Column:
    """A bar time: ``YYYY-MM-DD HH:MM[:SS]`` or 14 digits; NULL when invalid."""
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")),
        F.when(text.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss"))),
    )
    return parsed.cast("timestamp_ntz")


def _numbers(rows: DataFrame, names: list[str]) -> DataFrame:
    """Columns of JSON texts as finite doubles, else NULL (numeric strings count)."""
    def each(df: DataFrame, change) -> DataFrame:
        others = [c for c in df.columns if c not in names]
        packed = df.select(*others, F.struct(*names).alias("_texts"))
        return evaluate_once(packed, **{n: change(F.col(f"_texts.{n}")) for n in names}).drop("_texts")

    unquoted = each(rows, lambda text: F.regexp_replace(text, r'^"(.*)"\z', "$1"))
    values = each(unquoted, lambda text: F.when(text.rlike(NUMBER), text.try_cast("double")))
    return values.withColumns({n: F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), F.col(n)) for n in names})


def decode_bars(scanned: DataFrame) -> DataFrame:
    """One typed row per bar of every accepted answer, before range clipping.

    A response whose bar list has odd length, whose values item is not an
    even-length list, or which holds a non-null time that is not a real
    date-time gives no rows at all.  Repeated field names keep their last
    value; unknown names are ignored; absent or non-numeric values are NULL.
    """
    acc = evaluate_once(
        scanned.where(F.col("accepted")).select("response_id", "_bars"),
        _items=F.coalesce(F.from_json("_bars", "array<string>"), F.array().cast("array<string>")),
    )
    times = F.filter("_items", lambda x, i: i % 2 == 0)
    values = F.filter("_items", lambda x, i: i % 2 == 1)
    parsed = F.transform(
        F.arrays_zip(times.alias("t"), values.alias("v")),
        lambda p: F.struct(
            p["t"].alias("t"),
            _bar_time(p["t"]).alias("ts"),
            F.from_json(p["v"], "array<string>").alias("kv"),
        ),
    )
    pairs = evaluate_once(acc.select("response_id", "_items"), _pairs=parsed)
    bad_pair = F.exists(
        "_pairs",
        lambda p: p["kv"].isNull()
        | (F.size(p["kv"]) % 2 != 0)
        | (p["t"].isNotNull() & p["ts"].isNull()),
    )
    good = pairs.where((F.size("_items") % 2 == 0) & ~bad_pair)
    rows = good.select("response_id", F.posexplode("_pairs").alias("pos", "p"))
    rows = rows.select("response_id", F.col("pos").cast("long").alias("pos"), F.col("p.ts").alias("trade_time"), F.col("p.kv").alias("_kv"))
    # From last to first, so that the first match of a name has its last value.
    fields = evaluate_once(
        rows,
        _names=F.reverse(F.filter("_kv", lambda x, i: i % 2 == 0)),
        _values=F.reverse(F.filter("_kv", lambda x, i: i % 2 == 1)),
    )
    texts = [F.get("_values", F.array_position("_names", name).cast("int") - 1).alias(name) for name in BAR_FIELDS]
    return _numbers(fields.select("response_id", "pos", "trade_time", *texts), BAR_FIELDS)


def clip_to_range(decoded: DataFrame, answers: DataFrame) -> DataFrame:
    """Decoded bars inside their request's range, both ends inclusive.

    ``answers`` needs only ``response_id``, ``requested_start`` and
    ``requested_end``; pass the unparsed answer rows so the bodies are not
    parsed again for this lookup.
    """
    ranges = answers.select(
        "response_id",
        ts_from_14(F.col("requested_start")).alias("_start"),
        ts_from_14(F.col("requested_end")).alias("_end"),
    )
    return (
        decoded.join(ranges, "response_id")
        .where(F.col("trade_time").between(F.col("_start"), F.col("_end")))
        .drop("_start", "_end")
    )


def newest_answers(scanned: DataFrame) -> DataFrame:
    """Each request's newest answer: greatest ``received_at``, then ``response_id``."""
    return keep_last(scanned, ["request_id"], ["received_at", "response_id"])


def newest_responses(responses: DataFrame) -> DataFrame:
    """Saved answers reduced to each request's newest one, before any parsing.

    The winner is chosen on the narrow ``(request_id, received_at,
    response_id)`` columns; the bodies are only semi-joined to the winners
    (one row per request, which AQE broadcasts by its measured size), so
    no answer body is shuffled by request and older answers are never parsed.
    """
    winners = keep_last(
        responses.select("request_id", "received_at", "response_id"),
        ["request_id"],
        ["received_at", "response_id"],
    ).select("response_id")
    return responses.join(winners, "response_id", "left_semi")


def to_raw_bars(newest: DataFrame, clipped: DataFrame) -> DataFrame:
    """Raw bars of each request's newest answer: one row per minute, units converted.

    ``newest`` needs ``response_id``, ``request_id`` and ``code`` (the
    unparsed answer rows will do).  Within a request the bar with the
    greatest list position wins whole per minute.  ``vol`` is lots times
    100 and ``amount`` is rounded, both with NULL as 0 and halves to even;
    prices stay NULL when missing.
    """
    answers = newest.select("response_id", "request_id", canonical_code(F.col("code")).alias("ts_code"))
    bars = clipped.join(answers, "response_id")
    bars = keep_last(bars, ["request_id", "trade_time"], ["pos"])
    return bars.select(
        "request_id",
        "ts_code",
        F.lit(0).cast("long").alias("page_offset"),
        "trade_time",
        "open",
        "close",
        "high",
        "low",
        round_half_even(F.coalesce(F.col("volume"), F.lit(0.0)) * LOT_SIZE).alias("vol"),
        round_half_even(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"),
        F.date_format("trade_time", "yyyyMMdd").alias("trade_date"),
    )


def empty_answer() -> Column:
    """Whether an accepted answer says that there are no bars, rather than giving bars that cannot be decoded."""
    return (F.coalesce(F.col("items"), F.lit(0)) == 0) & F.coalesce(F.ltrim("_bars").startswith("["), F.lit(True))


def ingest_receipts(newest: DataFrame, decoded: DataFrame, raw: DataFrame) -> DataFrame:
    """One outcome per request from its newest answer.

    ``status`` is ``complete`` with at least one raw bar, else ``failed``
    with the scan error, ``decode`` when the answer failed to decode, or
    ``no_bars`` when it decoded to no bar inside the range.
    """
    decoded_ok = decoded.select("response_id").distinct().withColumn("_decoded", F.lit(True))
    stats = raw.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("trade_time").alias("first_trade_time"),
        F.max("trade_time").alias("last_trade_time"),
    )
    base = newest.join(decoded_ok, "response_id", "left").join(stats, "request_id", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    complete = rows >= 1
    error = (
        F.when(complete, F.lit(None).cast("string"))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(~empty_answer() & F.col("_decoded").isNull(), F.lit("decode"))
        .otherwise(F.lit("no_bars"))
    )
    return base.select(
        "request_id",
        F.col("requested_code").alias("ts_code"),
        "requested_start",
        "requested_end",
        F.when(complete, F.lit("complete")).otherwise(F.lit("failed")).alias("status"),
        rows.alias("rows"),
        F.when(complete, F.col("first_trade_time")).alias("first_trade_time"),
        F.when(complete, F.col("last_trade_time")).alias("last_trade_time"),
        F.when(complete, F.lit(LOT_SIZE).cast("long")).alias("volume_multiplier"),
        error.alias("error"),
    )
