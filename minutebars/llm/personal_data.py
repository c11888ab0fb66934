"""Find personal data in texts: patterns propose spans, checksums confirm them, context words set the score.

Every pattern needs time in proportion to the text, also on very long runs of
letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from minutebars.llm.words import documents, slices

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
#: The kinds that a pattern and a plain validity check settle.  The others also need a high enough score.
CERTAIN = KINDS[:4]
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "ssn": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}")
#: Characters of an account number (IBAN) by country.
_IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_IBAN_RESTS = {size: re.compile(rf"(?: ?[A-Z0-9]){{{size - 4}}}\b") for size in set(_IBAN_SIZES.values())}
_START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
#: Words that make a kind likelier when they stand shortly before a span.
_CONTEXT = {
    "email": {"mail", "email", "contact"}, "ip": {"ip", "address", "host", "login"},
    "card": {"card", "visa", "credit", "payment"}, "phone": {"phone", "tel", "call", "mobile", "fax"},
    "iban": {"iban", "account", "bank"}, "ssn": {"ssn", "social", "security"},
}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _mod_97(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = "".join(c for c in found if c.isdigit())
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local parts are read backwards from each ``@``, so no run of letters is tried twice."""
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """The country tells where a number ends, so words and numbers behind it do not matter."""
    start = _IBAN_START.search(text)
    while start:
        size = _IBAN_SIZES.get(start[0][:2])
        rest = size and _IBAN_RESTS[size].match(text, start.end())
        if rest and _mod_97((start[0] + rest[0]).replace(" ", "")):
            yield start.start(), rest.end()
            start = _IBAN_START.search(text, rest.end())
        else:
            start = _IBAN_START.search(text, start.end())


def _score(kind: str, text: str, start: int) -> float:
    before = re.findall(r"[a-z]+", text[max(0, start - CONTEXT_CHARS):start].lower())
    return min(1.0, _START_SCORE[kind] + 0.3 * (not _CONTEXT[kind].isdisjoint(before)))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All spans as (kind, start, end, score), by start and then in the order of KINDS; offsets count code points."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("iban", *span) for span in _ibans(text)]
    for kind, pattern in _PATTERNS.items():
        if kind != "phone" or "+" in text:
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text)
                      if m.end() - m.start() > 6 and _valid(kind, m[0])]
    scored = [(kind, start, end, _score(kind, text, start)) for kind, start, end in found]
    return sorted((x for x in scored if x[0] in CERTAIN or x[3] >= LEAST_SCORE), key=lambda x: (x[1], KINDS.index(x[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(text)]
                     for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(spans, _SPANS)], ["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end, score) for every row with a doc_id.

    An empty or null text has an empty list.  Repeated rows are searched each.
    """
    return documents(docs).mapInArrow(
        _search, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>")
