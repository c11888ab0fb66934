"""Instrument code rules.

A canonical code is six digits, a dot and an exchange of SH, SZ or BJ.
Input codes are stripped, upper-cased and split at their last dot; a few
exchange spellings are aliased first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebars.functions.text import after_last, before_last, strip

# Exchange spellings accepted for the three canonical exchanges.
EXCHANGE_ALIASES = {"SSE": "SH", "SHSE": "SH", "SZSE": "SZ", "BSE": "BJ"}
EXCHANGES = ["SH", "SZ", "BJ"]


def alias_exchange(c: Column) -> Column:
    """Map exchange aliases to their canonical name; other text passes."""
    aliases = F.create_map(*[F.lit(x) for pair in EXCHANGE_ALIASES.items() for x in pair])
    return F.coalesce(F.try_element_at(aliases, c), c)


def before_last_dot(c: Column) -> Column:
    return before_last(c, ".")


def after_last_dot(c: Column) -> Column:
    return after_last(c, ".")


def parse_code(raw: Column) -> dict[str, Column]:
    """Canonicalize a code column.

    Returns expressions for ``ts_code``, ``symbol``, ``exchange`` (NULL when
    rejected) and ``reject``: ``empty``, ``no_dot``, ``bad_exchange`` or
    ``bad_symbol``, the first that applies.
    """
    text = F.upper(strip(raw))
    has_dot = F.instr(text, ".") > 0
    symbol = before_last_dot(text)
    exchange = alias_exchange(after_last_dot(text))
    reject = (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(~has_dot, F.lit("no_dot"))
        .when(~exchange.isin(*EXCHANGES), F.lit("bad_exchange"))
        .when(~symbol.rlike(r"^[0-9]{6}\z"), F.lit("bad_symbol"))
    )
    ok = reject.isNull()
    return {
        "ts_code": F.when(ok, F.concat(symbol, F.lit("."), exchange)),
        "symbol": F.when(ok, symbol),
        "exchange": F.when(ok, exchange),
        "reject": reject,
    }


def canonical_code(raw: Column) -> Column:
    """The canonical ``ts_code`` of a code, or NULL when it is invalid."""
    return parse_code(raw)["ts_code"]


def split_ts_code(ts_code: Column) -> tuple[Column, Column]:
    """Symbol and exchange of a code split at its last dot, unchecked."""
    return before_last_dot(ts_code), after_last_dot(ts_code)
