"""Repair conversations whose turns are missing, repeated, cut short or in the wrong role.

A sound conversation has at most one system turn and then pairs of user and assistant turns.  Each damaged one is
brought there by the cheapest edits: keep or delete a row, give it the role that is due, or insert an empty turn.

The costs from every row and role to the end come from the last row backwards.  Edits on a cheapest way
then link nodes (a row and the role before it), and these links are doubled: a node's rank
among all by its first 1, 2, 4, ... edits follows from its own rank and that of the node so many edits on.  Equal
costs are settled by these ranks, and the doubled links read out each way at once.

Conversations are cut into segments of at most SEGMENT_ROWS rows, whatever their length.  A segment is summed up
by its costs between the roles before and after it, and only these summaries meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.session import materialize

SEGMENT_ROWS = 1 << 12
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# Edits by their initials, in the order in which equal costs are settled.
EDITS = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(4)
_NEVER = 1 << 40

# What came before: nothing, a system, a user or an assistant turn.  Next is due a user turn, or an assistant after a user.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = np.array([_USER, _USER, _ASSISTANT, _USER])
_ROLES = {"u": "user", "a": "assistant"}
_INITIALS = "sua"
# Where a row of each initial (the last: any other) leads when it is kept, by what came before; -1: nowhere.
_KEPT = np.array([[_SYSTEM, -1, -1, -1], [_USER, _USER, -1, _USER], [-1, -1, _ASSISTANT, -1], [-1, -1, -1, -1]])
# Initials that may follow each other, as 4 * first + second: system and user, user and assistant, assistant and user.
SOUND = [1, 6, 9]
# Costs of what is still due when a conversation ends.
_AT_END = [0, 2 * INSERT_COST, INSERT_COST, 0]

_SPACE = r"\x20\x09-\x0D"


def _marked(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number all rows in order, and tell each one's first fault beside what repairs need to know of it.

    Partitions are cut by order, so that one conversation may lie in many.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "digest"]
    n = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("digest", F.sha2("text", 256)).repartitionByRange(n, *order).sortWithinPartitions(*order)
    rows = materialize(rows.withColumn("position", F.monotonically_increasing_id()), "turns")
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("position").alias("position"))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(F.col("text").rlike(rf"[^.!?{_SPACE}][{_SPACE}]*\z"), "truncated"))
    initial = F.array_position(F.array(*map(F.lit, _INITIALS)), F.substring("role", 1, 1))
    marked = rows.join(first.select("position", F.lit(True).alias("first")), "position", "left").select(
        "conv_id", "turn", "position", F.shiftright("position", SEGMENT_ROWS.bit_length() - 1).alias("segment"), fault.alias("fault"),
        F.when(initial == 0, len(_INITIALS)).otherwise(initial - 1).cast("int").alias("initial"))
    return rows, materialize(marked.select("*", F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("lost"),
                                           F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("cut")), "turn_faults")


class _Segments:
    """Rows of several segments in a row; segment i owns ``starts[i]:stops[i]``.

    Each has a layer of costs before every row and one behind the last.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by("position").combine_chunks()
        conv = np.asarray(pc.dictionary_encode(table["conv_id"], null_encoding="encode").combine_chunks().indices)
        self.starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        self.stops = np.append(self.starts[1:], len(conv))
        self.conv_id = table["conv_id"].take(self.starts)
        self.first = np.asarray(table["position"])[self.starts]
        self.initial = np.asarray(table["initial"])
        self.lost, self.cut = np.asarray(table["lost"]), np.asarray(table["cut"])

    def choices(self, rows: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Costs of each edit but insertion, from the costs after the rows."""
        stays = np.where(self.lost[rows], _NEVER, TRUNCATED_COST * self.cut[rows])[:, None, None]
        to = _KEPT[self.initial[rows]][..., None]
        kept = np.where(to < 0, _NEVER, np.take_along_axis(after, np.maximum(to, 0), 1) + stays)
        return np.stack([after + DELETE_COST, kept, after[:, _DUE] + stays + REROLE_COST])

    def costs(self, ends: np.ndarray) -> np.ndarray:
        """Least costs from every layer and state to the end, for one or more sets of costs at the end."""
        sizes, number = self.stops - self.starts, np.arange(len(self.starts))
        found = np.zeros((len(self.initial) + len(number), *ends.shape[1:]), np.int64)
        found[self.stops + number] = ends
        longest = np.argsort(-sizes, kind="stable")
        for back in range(1, sizes.max() + 1):
            going = longest[:np.searchsorted(-sizes[longest], -back, "right")]
            rows = self.stops[going] - back
            best = self.choices(rows, found[rows + going + 1]).min(0)
            for _ in range(2):  # two insertions lead from any state to any other that they can reach
                best = np.minimum(best, best[:, _DUE] + INSERT_COST)
            found[rows + going] = best
        return found


def _summaries(key: tuple, table: pa.Table) -> pa.Table:
    """Costs of each segment from every state before it to every state after it."""
    part = _Segments(table)
    number = np.arange(len(part.starts))
    ends = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, _NEVER), (len(number), 4, 4))
    costs = np.minimum(part.costs(ends)[part.starts + number], _NEVER)
    before, after = part.initial[:-1], part.initial[1:]
    sound = np.isin(before * 4 + after, SOUND)
    inside = np.ones(len(sound), bool)
    inside[part.starts[1:] - 1] = False
    illegal = np.append(0, np.cumsum(~sound & inside))
    return pa.table({"conv_id": part.conv_id, "segment": pa.array([key[0].as_py()] * len(number)), "first": part.first,
                     "opening": part.initial[part.starts], "closing": part.initial[part.stops - 1],
                     "illegal": illegal[part.stops - 1] - illegal[part.starts], "costs": costs.tolist()})


_SUMMARY = "conv_id long, segment long, first long, opening int, closing int, illegal long, costs array<array<long>>"


def _links(part: _Segments, ends: np.ndarray, final: np.ndarray) -> np.ndarray:
    """Where each edit leads from every node on a cheapest way, by edit; -1 where it costs more."""
    number, rows = np.arange(len(part.starts)), np.arange(len(part.initial))
    costs = part.costs(ends[:, :, None])
    layer = rows + np.repeat(number, part.stops - part.starts)
    nodes = np.arange(costs.size).reshape(-1, 4)
    found = np.full((4, *nodes.shape), -1)
    cheapest = part.choices(rows, costs[layer + 1])[..., 0] == costs[layer, :, 0]
    kept = _KEPT[part.initial]
    targets = [nodes[layer + 1], np.take_along_axis(nodes[layer + 1], np.maximum(kept, 0), 1), nodes[layer + 1][:, _DUE]]
    for edit, fits, to in zip((_DELETE, _KEEP, _REROLE), cheapest, targets):
        found[edit, layer] = np.where(fits, to, -1)
    # Turns that are due behind the last row belong to the last segment.
    open_layers = np.append(layer, (part.stops + number)[final])
    inserts = costs[open_layers][:, _DUE, 0] + INSERT_COST == costs[open_layers, :, 0]
    found[_INSERT, open_layers] = np.where(inserts, nodes[open_layers][:, _DUE], -1)
    return found.reshape(4, -1)


def _least_ways(links: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each node's least first edit, its number of edits to the end, and the nodes 1, 2, 4, ... edits on.

    All nodes are ranked by their next 1, 2, 4, ... edits.  Of the links of a node, the one with the least
    edit, and then with the least rank of the node behind it, begins the least way.
    """
    nodes = np.arange(links.shape[1])
    ended = (links < 0).all(0)
    edit = np.where(ended, -1, (links >= 0).argmax(0))
    jumps = [np.where(ended, nodes, links[edit, nodes])]
    rank, length = edit + 1, (~ended).astype(np.int64)
    while not ended[jumps[-1]].all():
        jump = jumps[-1]
        rank = np.unique(rank * (len(nodes) + 5) + rank[jump], return_inverse=True)[1]
        length = length + length[jump]
        jumps.append(jump[jump])
    order = np.where(links < 0, _NEVER, np.arange(4)[:, None] * (len(nodes) + 5) + rank[links])
    return np.where(ended, -1, order.argmin(0)), length, jumps


def _ways(key: tuple, rows: pa.Table, summaries: pa.Table) -> pa.Table:
    """The least cheapest edits of each segment, for every state before it, and the state after them."""
    part = _Segments(rows)
    summaries = summaries.sort_by("first")
    links = _links(part, np.array(summaries["end"].to_pylist(), np.int64), np.asarray(summaries["final"]))
    edit, length, jumps = _least_ways(links)
    begin = ((part.starts + np.arange(len(part.starts)))[:, None] * 4 + np.arange(4)).ravel()
    sizes = length[begin]
    stops = np.cumsum(sizes)
    at = np.repeat(begin, sizes)
    step = np.arange(len(at)) - np.repeat(stops - sizes, sizes)
    for k, jump in enumerate(jumps):
        at = np.where(step >> k & 1, jump[at], at)
    ends = np.stack([stops - sizes, stops], 1).tolist()

    def texts(codes: str, index: np.ndarray) -> list[list[str]]:
        line = np.frombuffer(codes.encode(), np.uint8)[index].tobytes().decode()
        found = [line[start:stop] for start, stop in ends]
        return [found[i:i + 4] for i in range(0, len(found), 4)]

    return pa.table({"conv_id": part.conv_id, "first": part.first, "exits": (jumps[-1][begin] % 4).reshape(-1, 4).tolist(),
                     "audits": texts(EDITS, edit[at]), "states": texts("-sua", jumps[0][at] % 4)})


_WAYS = "conv_id long, first long, exits array<long>, audits array<string>, states array<string>"


def _turns_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit that leaves a turn: its place, the row it takes the text from and the role that it gives."""
    for batch in batches:
        found = []
        for conv_id, part, audit, states in zip(*(batch[c].to_pylist() for c in ("conv_id", "first", "audit", "states"))):
            position = part
            for step, (edit, state) in enumerate(zip(audit, states)):
                if edit != "D":
                    found.append((conv_id, part, step, None if edit == "I" else position, None if edit == "K" else _ROLES[state]))
                position += edit != "I"
        columns = zip(*found) if found else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _LEFT_COLUMNS)


_LEFT_COLUMNS = ["conv_id", "part", "step", "position", "given"]


def _ends(segments: Column) -> Column:
    """Costs at the end of every segment, from the last one backwards; ``before`` are those where the first one starts."""
    def back(done: Column, segment: Column) -> Column:
        before = F.transform(segment.costs, lambda row: F.array_min(F.zip_with(row, done.before, lambda a, b: a + b)))
        this = F.struct(segment.segment.alias("segment"), segment.first.alias("first"), done.before.alias("end"),
                        (F.size(done.ends) == 0).alias("final"))
        return F.struct(before.alias("before"), F.concat(done.ends, F.array(this)).alias("ends"))

    start = F.expr(f"""named_struct('before', array({", ".join(f"{c}L" for c in _AT_END)}), 'ends',
                       cast(array() as array<struct<segment:bigint,first:bigint,end:array<bigint>,final:boolean>>))""")
    return F.aggregate(F.reverse(segments), start, back)


def _taken(ways: Column) -> Column:
    """Follow the edits of all segments from the start: each segment's way depends on the state that the one before leaves."""
    def forth(done: Column, way: Column) -> Column:
        this = F.struct(way.first.alias("first"), F.get(way.audits, done.state).alias("audit"), F.get(way.states, done.state).alias("states"))
        return F.struct(F.get(way.exits, done.state).alias("state"), F.concat(done.parts, F.array(this)).alias("parts"))

    start = F.expr("""named_struct('state', 0L, 'parts', cast(array() as array<struct<first:bigint,audit:string,states:string>>))""")
    return F.aggregate(ways, start, forth).parts


def _in_order(*columns: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(*columns)))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring every conversation (``conv_id``, ``turn``, ``role``, ``text``) into a sound structure.

    Returns a report and the repaired turns.  The report has a row for each conv_id: ``gaps`` (turn
    numbers that are missing between the first and the last), the rows whose first fault is being ``blank``,
    a ``duplicate`` of an earlier row or ``truncated`` (no full stop, exclamation or question mark at the end),
    ``illegal`` (neighbouring rows whose roles cannot follow each other), the ``cost`` of the cheapest edits, and
    the edits themselves as ``audit``: D deletes a row, I inserts an empty turn, K keeps a row and R gives it
    the role that is due.  Blank and duplicate rows are deleted.  Among equally cheap edits the audit that comes first in the alphabet
    is taken.  The turns have ``conv_id``, ``role`` and ``text``, in the order of ``part`` and ``step``.

    Roles are told by their first letter.  Null roles and texts count as empty, so such texts are blank.  Rows without
    a turn number come first and leave no gap; rows with the same one stand by role and text.  Rows without a conv_id are one
    conversation.  An empty table gives two empty ones.
    """
    rows, signs = _marked(conversations)
    summaries = signs.groupBy("segment").applyInArrow(_summaries, _SUMMARY)
    segments = summaries.groupBy("conv_id").agg(
        _in_order("segment", "first", "opening", "closing", "illegal", "costs").alias("segments"))
    between = F.filter("segments", lambda x, i: (i > 0) & ~(F.get("segments", i - 1).closing * 4 + x.opening).isin(SOUND))
    illegal = F.aggregate("segments", F.lit(0).cast("long"), lambda n, x: n + x.illegal) + F.size(between)
    chained = materialize(segments.select("conv_id", illegal.alias("illegal"), _ends(F.col("segments")).alias("found")), "segments")

    ends = chained.select(F.inline("found.ends"))
    ways = signs.groupBy("segment").cogroup(ends.groupBy("segment")).applyInArrow(_ways, _WAYS)
    taken = materialize(ways.groupBy("conv_id").agg(_in_order("first", "exits", "audits", "states").alias("ways"))
                        .select("conv_id", _taken(F.col("ways")).alias("parts")), "edits")

    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    conv = F.struct("conv_id").alias("conv")
    counts = signs.groupBy("conv_id").agg(F.coalesce(turns, F.lit(0)).alias("gaps"), *faults)
    audit = F.array_join(F.transform("parts", lambda p: p.audit), "")
    report = (counts.select(conv, *counts.columns).join(chained.select(conv, "illegal", F.get("found.before", F.lit(0)).alias("cost")), "conv")
              .join(taken.select(conv, audit.alias("audit")), "conv").drop("conv"))

    left = taken.select("conv_id", F.inline("parts")).mapInArrow(
        _turns_left, "conv_id long, part long, step int, position long, given string")
    texts = rows.select("position", "role", "text")
    kept = left.where("position IS NOT NULL").join(texts, "position").select(
        "conv_id", "part", "step", F.coalesce("given", "role").alias("role"), "text")
    inserted = left.where("position IS NULL").select("conv_id", "part", "step", F.col("given").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(inserted)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        found = []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
            if digest is None or conv_id != current:
                if digest:
                    found.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read in order without gathering them (``conv_id``, ``sha256``)."""
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "step")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(_digests, "conv_id long, sha256 string")
