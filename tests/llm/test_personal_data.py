"""Personal data against the plain patterns.  All addresses and numbers here are made up for the tests."""

import random
import re
import time

from minutebars.llm.personal_data import CERTAIN, find_spans, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_equals_plain_patterns_on_random_text():
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choices(["a", "é", "@", ".", "+", "-", " ", "7", "12", "(", "b.c", "1.2.3", "378282246310005",
                                    "+49 30 ", "@x.y", "_", "%"], k=rng.randrange(40)))
        assert [s[:3] for s in find_spans(text) if s[0] in CERTAIN] == plain(text), text


def test_checksums_and_context():
    kinds = lambda text: [s[0] for s in find_spans(text)]
    assert kinds("DE89 3704 0044 0532 0130 00") == ["iban"]
    assert kinds("DE88 3704 0044 0532 0130 00") == []
    assert kinds("code 078-05-1120") == [] and kinds("his social security no 078-05-1120") == ["ssn"]
    assert find_spans("call +49 (30) 1234567")[0][3] > find_spans("or +49 (30) 1234567")[0][3]


def test_account_numbers_end_where_their_country_says():
    first, second = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    for text in (f"{first} BIC COBADEFF", f"{first} 17 EUR", f"AB12 {first} {second} {second} X"):
        found = [text[start:end] for kind, start, end, _ in find_spans(text) if kind == "iban"]
        assert found == [x for x in (first, second, second) if x in text]
    assert not find_spans(f"{second}7")


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    for unit in ("a", "1", "1.", "a.", "+1", "1 ", "@a", "A1", "-"):
        find_spans(unit * 200_000)
    assert time.perf_counter() - start < 20


def test_odd_tables(make):
    assert personal_data(make([])).count() == 0
    found = personal_data(make([(1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c"), (None, "a@b.c")])).collect()
    assert sorted((r.doc_id, len(r.spans)) for r in found) == [(1, 0), (2, 0), (3, 1), (3, 1)]
