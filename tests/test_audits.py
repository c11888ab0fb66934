"""Audits of parts, gaps, calendars and runs, and research tables, against plain Python over whole tables."""

import datetime as dt
import math
import os
import re
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from minutebars.operators import backfill
from minutebars.operators.research import SESSION_MINUTES
from minutebars.plans import coverage, runs, snapshot, universe
from minutebars.schemas import PUBLIC_BARS
from minutebars.operators.research import session_panel

from helpers import norm, rows_of

PRICES = ["open", "high", "low", "close"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    found = os.path.join(data_root, request.param)
    return found if os.path.isdir(found) else pytest.skip(f"{request.param} is not present")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def same(found, expected):
    assert found == sorted((tuple(norm(v) for v in row) for row in expected), key=repr)


def instrument(part_file):
    symbol, _, exchange = part_file.split("/")[-2].rpartition("_")
    exchange = exchange.strip().upper()
    return symbol, {"SSE": "SH", "SHSE": "SH", "SZSE": "SZ", "BSE": "BJ"}.get(exchange, exchange)


def labels(part_file):
    found = re.search(r"_(\d{14})_(\d{14})[^/]*$", part_file)
    return found.groups() if found else None


def clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def latest_bars(folder):
    """The stored row that counts for each instrument and minute."""
    return {(r["symbol"], r["exchange"], r["timestamp"]): {k: clean(v) for k, v in r.items()} for r in table(folder, "minute_bars")}


def test_part_overlaps(spark, folder):
    held = defaultdict(set)
    for r in table(folder, "raw_bars"):
        held[r["part_file"]].add(r["trade_time"])
    expected = []
    for part, minutes in held.items():
        others = [p for p in held if p != part and instrument(p) == instrument(part)]
        ours = labels(part)
        overlapping = sum(bool(ours and labels(p)) and labels(p)[0] <= ours[1] and ours[0] <= labels(p)[1] for p in others)
        if overlapping:
            earlier = set().union(*(held[p] for p in others if p.encode() < part.encode()))
            expected.append((*instrument(part), part, *ours, overlapping, len(minutes & earlier)))
    same(rows_of(snapshot.part_overlap_report(spark, folder)), expected)


def test_touching_and_nested_ranges_overlap(spark):
    from minutebars.operators.parts import part_overlap_report

    ranges = [(1, 5), (5, 7), (8, 9), (2, 3), (8, 8), (20, 21)]
    parts = [f"stock/000001_SZ/part_{a:014d}_{b:014d}.parquet" for a, b in ranges] + ["stock/000001_SZ/all.parquet"]
    rows = spark.createDataFrame([("000001", "SZ", p, dt.datetime(2024, 1, 2)) for p in parts],
                                 "symbol string, exchange string, part_file string, trade_time timestamp_ntz")
    found = {r.part_file: (r.overlapping_parts, r.rewritten_minutes) for r in part_overlap_report(rows).collect()}
    assert found == {p: (n, 1) for p, n in zip(parts, [2, 1, 1, 1, 1])}


def test_provenance(spark, folder):
    source = {key: "prior_history" for key in latest_bars(folder)}
    parts = set()
    for r in sorted(table(folder, "raw_bars"), key=lambda r: r["part_file"].encode()):
        source[(*instrument(r["part_file"]), r["trade_time"])] = r["part_file"]
        parts.add((*instrument(r["part_file"]), r["part_file"]))
    minutes = defaultdict(list, {part: [] for part in parts})
    for (symbol, exchange, time), name in source.items():
        minutes[symbol, exchange, name].append(time)
    same(rows_of(snapshot.snapshot_provenance(spark, folder)),
         [(*key, len(found), min(found, default=None), max(found, default=None)) for key, found in minutes.items()])


def test_backfill_plan(spark, folder):
    calendar = {r.trade_date: r.position for r in coverage.effective_calendar(spark, folder).collect()}
    gaps = {(r.symbol, r.exchange, r.trade_date) for r in coverage.missing_days(spark, folder).collect()}
    end = max(calendar)
    for r in coverage.absent_instruments(spark, folder).collect():
        span = max(r.listing_date, dt.date(2005, 1, 1)), min(end, r.delisting_date or end)
        gaps |= {(r.symbol, r.exchange, day) for day in calendar if span[0] <= day <= span[1]}
    held, asked = set(), defaultdict(set)
    for r in table(folder, "raw_bars"):
        key = instrument(r["part_file"])
        held.add((*key, r["trade_time"].date()))
        asked[key].add(labels(r["part_file"]))

    def action(symbol, exchange, day):
        whole = any(x and x[0] <= f"{day:%Y%m%d}093000" and x[1] >= f"{day:%Y%m%d}150000" for x in asked[symbol, exchange])
        return "publish" if (symbol, exchange, day) in held else "none" if whole else "request"

    expected = []
    for key, days in groupby(sorted(gaps), key=lambda g: g[:2]):
        planned = [(calendar[day], day, action(*key, day)) for *_, day in days]
        run = []
        for step in [*planned, (None, None, None)]:
            if run and (step[2] != run[-1][2] or step[0] != run[-1][0] + 1):
                expected.append((*key, run[0][1], run[-1][1], len(run), run[-1][2]))
                run = []
            run.append(step)
    plan = coverage.backfill_plan(spark, folder)
    same(rows_of(plan), expected)


def test_backfill_requests_are_cut(spark):
    plan = spark.createDataFrame([("000001", "SZ", dt.date(2020, 1, 1), dt.date(2022, 3, 1), 500, "request"),
                                  ("000002", "SZ", dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, "request"),
                                  ("000003", "SZ", dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, "publish")],
                                 "symbol string, exchange string, start_date date, end_date date, trading_days long, action string")
    found = sorted(map(tuple, backfill.backfill_requests(plan).collect()))
    assert [f[0] for f in found] == ["000001.SZ"] * 3 + ["000002.SZ"]
    days = [tuple(dt.datetime.strptime(x, "%Y%m%d%H%M%S").date() for x in f[1:]) for f in found[:3]]
    assert days[0][0] == dt.date(2020, 1, 1) and days[-1][1] == dt.date(2022, 3, 1)
    assert all((b - a).days < 370 for a, b in days)
    assert all(b[0] - a[1] == dt.timedelta(1) for a, b in zip(days, days[1:]))


def test_export_completeness(spark, folder):
    members = {r.ts_code for r in universe.load_universe(spark, folder).collect()}
    exports = defaultdict(lambda: defaultdict(set))
    for r in table(folder, "run_manifest"):
        if r["asset"] == "stock":
            exports[r["requested_start"], r["requested_end"]][r["ts_code"]].add(r["status"])
    expected = []
    for bounds, codes in exports.items():
        done = sum("complete" in codes[c] for c in members & set(codes))
        failed, outside = len(members & set(codes)) - done, len(set(codes) - members)
        missed = len(members) - done - failed
        expected.append((*bounds, len(members), done, failed, missed, outside, not failed + missed + outside))
    same(rows_of(runs.export_completeness(spark, folder)), expected)
    from minutebars.operators.runs import incomplete_members
    from minutebars.sources.tables import read_table

    left = incomplete_members(read_table(spark, folder, "run_manifest"), universe.load_universe(spark, folder))
    same(rows_of(left), [(*bounds, c, "failed" if c in codes else "not_attempted") for bounds, codes in exports.items()
                         for c in members if "complete" not in codes.get(c, ())])


def test_triage(spark, folder):
    listed = {(f"{r.symbol}.{r.exchange}", "stock"): (r.listing_date, r.delisting_date) for r in universe.load_listings(spark, folder).collect()}
    day = lambda text: dt.datetime.strptime(text[:8], "%Y%m%d").date()
    for r in sorted(table(folder, "fund_basic"), key=lambda r: r["row_no"]):
        listed[r["ts_code"], "etf"] = tuple(day(r[c]) if r[c] else None for c in ("list_date", "delist_date"))
    rows = table(folder, "run_manifest")
    done = [r for r in rows if r["status"] == "complete"]
    failed = [r for r in rows if r["status"] != "complete"]
    message = lambda r: next((line.strip() for line in reversed((r["error"] or "").splitlines()) if line.strip()), None)

    def finding(r):
        own = [(d["requested_start"], d["requested_end"]) for d in done if (d["ts_code"], d["asset"]) == (r["ts_code"], r["asset"])]
        start, end = r["requested_start"], r["requested_end"]
        first, last = listed.get((r["ts_code"], r["asset"]), (None, None))
        if any(a <= start and b >= end for a, b in own):
            return "cured"
        if not any(d["run_id"] == r["run_id"] for d in done):
            return "run_down"
        if "no bars" not in (message(r) or "").lower():
            return "request_error"
        if first and day(end) < first or last and day(start) > last:
            return "not_listed"
        return "before_history" if any(a > start for a, _ in own) and not any(a < start for a, _ in own) else "no_data"

    messages = [message(r) for r in failed]
    same(rows_of(runs.triage_failures(spark, folder)),
         [(r["run_id"], r["ts_code"], message(r), messages.count(message(r)) if message(r) else None, finding(r)) for r in failed])


def test_terminal_rollups(spark, folder):
    from minutebars.operators import ingest as ops
    from minutebars.sources.tables import read_table

    answers = {r.response_id: r for r in ops.scan_responses(read_table(spark, folder, "period_responses")).collect()}
    decoded = ops.decode_bars(ops.scan_responses(read_table(spark, folder, "period_responses"))).collect()
    time = lambda text: dt.datetime.strptime(text, "%Y%m%d%H%M%S")
    terminal, ranges = {}, defaultdict(set)
    for r in answers.values():
        if r.accepted and (any(d.response_id == r.response_id for d in decoded) or r["items"] == 0 and (r["_bars"] or "[").lstrip().startswith("[")):
            ranges[r.period, r.requested_code].add((time(r.requested_start), time(r.requested_end)))
    for d in sorted(decoded, key=lambda d: (answers[d.response_id].received_at, d.response_id, d.pos)):
        r = answers[d.response_id]
        if d.trade_time and time(r.requested_start) <= d.trade_time <= time(r.requested_end):
            terminal[r.period, r.requested_code, d.trade_time] = (*[d[c] for c in PRICES], round((d.volume or 0) * 100), float(round(d.amount or 0)))
    stored = {}
    for period, frame, at in (("5m", snapshot.resample_bars_5m(spark, folder), "bucket"), ("1d", snapshot.resample_bars_1d(spark, folder), "trade_date")):
        for r in frame.collect():
            bucket = r[at] if period == "5m" else dt.datetime.combine(r[at], dt.time())
            code = f"{r.symbol}.{r.exchange}"
            if any(a <= bucket <= b for a, b in ranges[period, code]):
                stored[period, code, bucket] = tuple(r[c] for c in [*PRICES, "volume", "turnover"])
    expected = []
    for key in set(terminal) | set(stored):
        t, s = terminal.get(key), stored.get(key)
        apart = lambda i, least: t[i] is not None and s[i] is not None and abs(t[i] - s[i]) >= least
        outcome = ("terminal_only" if not s else "stored_only" if not t else "changed" if t[4] is None or t[4] != s[4]
                   or apart(5, 1) or any(apart(i, 1.0000001e-7) for i in range(4)) else "match")
        expected.append((key[0], *key[1].split("."), key[2], outcome, t and t[3], s and s[3], t and t[4], s and s[4]))
    found = rows_of(snapshot.check_terminal_rollups(spark, folder))
    same(found, expected)
    if folder.endswith("odd"):
        assert {r[4] for r in found} == {"match", "changed", "terminal_only", "stored_only"}


def test_volume_units(spark, folder):
    days = defaultdict(list)
    for (symbol, exchange, time), r in latest_bars(folder).items():
        days["public", symbol, exchange, time.date()].append((r["close"], r["volume"], r["turnover"]))
    raw = {}
    for r in sorted(table(folder, "raw_bars"), key=lambda r: (r["part_file"].encode(), r["row_pos"])):
        raw[(*instrument(r["part_file"]), r["trade_time"])] = (clean(r["close"]), r["vol"], float(r["amount"]))
    for (symbol, exchange, time), bar in raw.items():
        days["raw", symbol, exchange, time.date()].append(bar)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in snapshot.check_volume_units(spark, folder).collect()}
    assert set(found) == set(days)
    for key, bars in days.items():
        good = [b for b in bars if all(x is not None and x > 0 for x in b)]
        ratio = sum(t for *_, t in good) / sum(c * v for c, v, _ in good) if good else None
        unit = next((name for name, a, b in (("shares", .5, 2), ("lots", 50, 200), ("converted_twice", .005, .02)) if ratio and a <= ratio <= b), "unclear")
        assert found[key] == (len(good), ratio and pytest.approx(ratio), unit)


def test_sector_indices(spark, folder):
    members = defaultdict(set)
    for r in table(folder, "sector_membership"):
        if r["ts_code"] is not None:
            members[r["sector"]].add(r["ts_code"].strip().upper())
    closes, bars = {}, defaultdict(dict)
    for r in sorted(snapshot.resample_bars_1d(spark, folder).collect(), key=lambda r: r.trade_date):
        code = f"{r.symbol}.{r.exchange}"
        ratio = r.close / closes[code] if r.close and closes.get(code) and min(r.close, closes[code]) > 0 else None
        bars[r.trade_date][code] = (ratio, r.turnover)
        closes[code] = r.close if r.close is not None else closes.get(code)
    found = {(r.sector, r.trade_date): tuple(r)[2:] for r in snapshot.sector_indices(spark, folder).collect()}
    count = 0
    for sector, codes in members.items():
        level = 1000
        for day in sorted(bars):
            traded = [bars[day][c] for c in codes if c in bars[day]]
            if traded:
                count += 1
                ratios = [r for r, _ in traded if r is not None]
                turnover = [t for _, t in traded if t is not None]
                mean = sum(ratios) / len(ratios) if ratios else None
                level *= mean or 1
                assert found[sector, day] == (len(codes), len(traded), sum(r > 1 for r in ratios), sum(r < 1 for r in ratios),
                                              pytest.approx(sum(turnover)) if turnover else None, mean and pytest.approx(mean), pytest.approx(level))
    assert len(found) == count


def panel_of(bars):
    expected = []
    for key, found in groupby(sorted(bars.items()), key=lambda b: b[0][:2]):
        found = {k[2]: r for k, r in found}
        close = None
        for day in sorted({t.date() for t in found}):
            grid = {dt.datetime.combine(day, dt.time(m // 60, m % 60)) for m in SESSION_MINUTES}
            for t in sorted(grid | {t for t in found if t.date() == day}):
                bar = found.get(t)
                if t in grid:
                    expected.append((*key, t, *([bar[c] for c in [*PRICES, "volume", "turnover"]] if bar else [*[close] * 4, 0, 0.0]), bar is None))
                close = bar["close"] if bar and bar["close"] is not None else close
    return expected


def test_session_panel(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    same(rows_of(snapshot.session_panel(spark, folder)), panel_of(latest_bars(folder)))


def test_session_panel_carries_closes_from_outside_the_session(spark):
    at = lambda day, h, m, s=0: dt.datetime(2024, 1, day, h, m, s)
    bars = {("1", "SZ", t): dict(zip([*PRICES, "volume", "turnover"], (c, c, c, c, 5, 1.0))) for t, c in [
        (at(2, 9, 31), None), (at(2, 11, 45), 3.0), (at(2, 14, 0, 30), 4.0), (at(2, 18, 0), 5.0), (at(5, 13, 1), 6.0), (at(8, 8, 0), None)]}
    rows = [(*k, *v.values()) for k, v in bars.items()]
    same(rows_of(session_panel(spark.createDataFrame(rows, PUBLIC_BARS))), panel_of(bars))
