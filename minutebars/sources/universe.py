"""Readers of the instrument universe file.

Two readers share the file but not the rules: the export universe filters
by status and requires valid codes; the listing reader, used for coverage,
keeps every row that names a symbol and an exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions.codes import alias_exchange, parse_code
from minutebars.functions.dates import loose_date
from minutebars.functions.plan import evaluate_once
from minutebars.functions.text import strip, text_or_empty
from minutebars.operators.dedup import keep_last


def _first_nonempty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def load_listings(stock_basic: DataFrame) -> DataFrame:
    """Listing date, delisting date and status per (symbol, exchange).

    ``symbol`` is the symbol column, else the text before the first dot of
    ``code``, then of ``ts_code``; ``exchange`` is the exchange column, else
    the text after the last dot of ``code``, then of ``ts_code`` (only when
    that text has a dot), with aliases applied.  Rows lacking either are
    skipped, codes are not otherwise checked, and the last row wins.
    """
    code = F.upper(strip(F.col("code")))
    ts_code = F.upper(strip(F.col("ts_code")))

    def after_dot(c: Column) -> Column:
        return F.when(F.instr(c, ".") > 0, alias_exchange(F.substring_index(c, ".", -1)))

    symbol = _first_nonempty(
        F.upper(strip(F.col("symbol"))),
        F.substring_index(code, ".", 1),
        F.substring_index(ts_code, ".", 1),
    )
    exchange = _first_nonempty(
        alias_exchange(F.upper(strip(F.col("exchange")))),
        after_dot(code),
        after_dot(ts_code),
    )
    rows = stock_basic.select(
        "row_no",
        symbol.alias("symbol"),
        exchange.alias("exchange"),
        loose_date(F.col("list_date")).alias("listing_date"),
        loose_date(F.col("delist_date")).alias("delisting_date"),
        text_or_empty(strip(F.col("list_status"))).alias("status"),
    ).where(F.col("symbol").isNotNull() & F.col("exchange").isNotNull())
    return keep_last(rows, ["symbol", "exchange"], ["row_no"]).select(
        "symbol", "exchange", "listing_date", "delisting_date", "status"
    )


def load_universe(stock_basic: DataFrame, status_filter: Iterable[str] | None = ("L",)) -> DataFrame:
    """Instruments to export: status filter, valid codes only, last row per code.

    The raw code is the first non-empty of ``ts_code`` and ``code``, else
    ``symbol.exchange``.  The status filter runs before deduplication; pass
    ``None`` or an empty filter to keep every status.
    """
    status = text_or_empty(F.upper(strip(F.col("list_status"))))
    raw = _first_nonempty(strip(F.col("ts_code")), strip(F.col("code")))
    raw = F.coalesce(raw, F.concat(strip(F.col("symbol")), F.lit("."), F.col("exchange")))
    texts = evaluate_once(stock_basic, _raw=raw).select(
        "row_no",
        "_raw",
        text_or_empty(strip(F.col("name"))).alias("name"),
        status.alias("list_status"),
        text_or_empty(strip(F.col("list_date"))).alias("list_date"),
    )
    code = parse_code(F.col("_raw"))
    rows = evaluate_once(texts, ts_code=code["ts_code"], symbol=code["symbol"], exchange=code["exchange"])
    wanted = [s for s in (status_filter or []) if s]
    if wanted:
        rows = rows.where(F.col("list_status").isin(*wanted))
    rows = rows.where(F.col("ts_code").isNotNull())
    return keep_last(rows, ["ts_code"], ["row_no"]).select(
        "ts_code", "symbol", "exchange", "name", "list_status", "list_date"
    )


def normalize_codes(stock_basic: DataFrame) -> DataFrame:
    """Canonical code of every universe row, or the reason it is rejected."""
    code = parse_code(F.col("ts_code"))
    return stock_basic.select(
        "row_no",
        F.col("ts_code").alias("raw"),
        code["ts_code"].alias("ts_code"),
        code["symbol"].alias("symbol"),
        code["exchange"].alias("exchange"),
        code["reject"].alias("reject"),
    )


def normalize_dates(stock_basic: DataFrame) -> DataFrame:
    """Listing and delisting dates of every universe row as dates or NULL."""
    return stock_basic.select(
        "row_no",
        loose_date(F.col("list_date")).alias("list_date"),
        loose_date(F.col("delist_date")).alias("delist_date"),
    )
