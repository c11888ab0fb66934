"""Text helpers shared by the code, date and request rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode spaces and tabs included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove white space (tabs and Unicode spaces included) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Stripped text, or NULL when it is NULL or empty."""
    s = strip(c)
    return F.when(s != "", s)


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def text_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def before_last(c: Column, sep: str) -> Column:
    """Text before the last ``sep``; empty when ``sep`` does not occur (NULL stays NULL)."""
    tail = F.substring_index(c, sep, -1)
    head = c.substr(F.lit(1), F.length(c) - F.length(tail) - F.lit(len(sep)))
    return F.when(F.instr(c, sep) > 0, head).when(c.isNotNull(), F.lit(""))


def after_last(c: Column, sep: str) -> Column:
    """Text after the last ``sep``; empty when ``sep`` does not occur (NULL stays NULL)."""
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, -1)).when(c.isNotNull(), F.lit(""))


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object with nothing but white space around it.

    Spark's JSON functions ignore what follows a value, so the text is also read as a list whose second and last
    item is the text's own digest: whatever else the text holds, it cannot close the list before that.
    """
    digest = F.md5(text)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>")
    alone = (F.size(items) == 2) & (F.get(items, F.lit(1)) == digest)
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))
