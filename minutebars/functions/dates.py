"""Date and time parsing rules for free-form text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebars.functions.text import digits_only, strip

# Texts that spreadsheet and dataframe exports write for a missing value.
MISSING_MARKERS = ["nan", "nat", "none"]


def loose_date(c: Column) -> Column:
    """A date from free-form text, or NULL.

    NULL, blank and missing-value markers give NULL.  Otherwise all
    non-digits are removed and the first eight digits are read as YYYYMMDD
    (NULL when no such day exists).  With fewer than eight digits the text
    would have to be an ISO ``YYYY-MM-DD`` date, which always has eight
    digits, so such texts give NULL too (``2024-1-5``, ISO week dates).
    """
    text = strip(c)
    digits = digits_only(text)
    missing = text.isNull() | (text == "") | F.lower(text).isin(*MISSING_MARKERS)
    return F.when(~missing & (F.length(digits) >= 8), F.try_to_date(F.substring(digits, 1, 8), "yyyyMMdd"))


def bound_14(c: Column, is_end: bool) -> Column:
    """Expand a request bound to 14 digits, or NULL when it has another length.

    Non-digits are removed; eight digits gain ``000000`` at a start and
    ``235959`` at an end, fourteen pass unchanged.
    """
    digits = digits_only(c)
    suffix = "235959" if is_end else "000000"
    return (
        F.when(F.length(digits) == 14, digits)
        .when(F.length(digits) == 8, F.concat(digits, F.lit(suffix)))
    )


def ts_from_14(c: Column) -> Column:
    """A 14-digit ``YYYYMMDDhhmmss`` text as TIMESTAMP_NTZ, NULL when invalid."""
    return F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")


def day_from_14(c: Column) -> Column:
    """The real day named by the first eight digits, NULL when none."""
    return F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")
