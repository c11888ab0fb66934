"""Facts about part files do not depend on how their rows are cut into chunks."""

import datetime as dt

from minutebars.operators.runs import part_facts


def test_defects_inside_and_between_chunks(spark):
    minutes = {"sorted": [1, 2, 3, 4, 5], "repeat": [1, 2, 2, 3], "decrease": [1, 3, 2, 4], "single": [7]}
    rows = [(part, pos, dt.datetime(2024, 1, 2, 9, minute), -1 if part == "single" else 10 * minute)
            for part, times in minutes.items() for pos, minute in enumerate(times)]
    raw = spark.createDataFrame(rows, "part_file string, row_pos long, trade_time timestamp_ntz, vol long")
    for chunk_rows in (1, 2, 3, 100):
        got = {r.part_file: r for r in part_facts(raw, chunk_rows).collect()}
        assert {p: (r.part_rows, r.first_trade_time.minute, r.last_trade_time.minute, r.volume_min, r.volume_max)
                for p, r in got.items()} == {"sorted": (5, 1, 5, 10, 50), "repeat": (4, 1, 3, 10, 30),
                                             "decrease": (4, 1, 4, 10, 40), "single": (1, 7, 7, -1, -1)}
        assert {p for p, r in got.items() if r.unsorted} == {"decrease"}
        assert {p for p, r in got.items() if r.duplicate} == {"repeat"}
        assert {p for p, r in got.items() if r.invalid_volume} == {"single"}
