"""Find documents that contain items of a benchmark, also with small changes.

Texts are compared in lower case with punctuation and white space folded.  An
item may differ from the document in a share of its characters.  Split into one
piece more than that number of edits, at least one piece must appear unchanged
(pigeonhole), so exact piece hits are the only places to look at.  The hits are
verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.words import documents, slices

EDIT_SHARE = 0.05
# Shorter items could be met by chance, so that only their exact words count, and are reported as such.
SHORT_CHARS = 40
#: Characters of benchmark items that one search automaton covers; larger benchmarks take several passes.
PASS_CHARS = 4_000_000

_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def fold(text: str) -> str:
    """Lower case, with every run of ASCII punctuation and white space as one space."""
    return b" ".join(text.lower().encode().translate(_FOLD).split()).decode()


def least_edits(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of ``pattern`` to any part of ``text`` and the end of that part; None beyond ``most``."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    top, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    up, down, distance, best = full, 0, len(pattern), None
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        across = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(across | up)), up & across
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        vertical = match | down
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


def _search(items: list[tuple[int, str]], share: float, exact_below: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        places = defaultdict(list)
        for number, (_, item) in enumerate(items):
            count = int(len(item) * share) + 1 if len(item) >= exact_below else 1
            cuts = [len(item) * i // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places[item[a:b]].append((number, a))
        search = ahocorasick.Automaton()
        for piece, found in places.items():
            search.add_word(piece, (len(piece), found))
        search.make_automaton()
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part, rows = batch.slice(start, stop - start), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    text = fold(text)
                    starts = defaultdict(set)
                    for end, (length, found) in search.iter(text):
                        for number, a in found:
                            starts[number].add(end + 1 - length - a)
                    for number, at in starts.items():
                        item_id, item = items[number]
                        if len(item) < exact_below:
                            # Words inside others are no match, and neither are changed ones.
                            if any(f" {text} "[a:a + len(item) + 2] == f" {item} " for a in at):
                                rows.append((doc_id, item_id, 0, True))
                            continue
                        most = int(len(item) * share)
                        # An item that has lost its first characters begins before the text does.
                        best, checked = None, -most - 1
                        for begin in sorted(at):
                            # Hits within reach of the last window are inside it already.
                            if begin <= checked:
                                continue
                            checked = begin + most
                            low = max(0, begin - most)
                            if text.startswith(item, max(0, begin)):
                                best = 0, begin + len(item)
                                break
                            near = least_edits(item, text[low:checked + len(item) + most], most)
                            if near and (best is None or near[0] < best[0]):
                                best = near[0], low + near[1]
                        if best:
                            rows.append((doc_id, item_id, best[0], False))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "edits", "short"])
    return run


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in lists of bounded size, so that no more than one list is in memory at once."""
    held, chars = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").where(
            "item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        text = fold(text)
        if text:
            held.append((item_id, text))
            chars += len(text)
        if chars >= PASS_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                      exact_below: int = SHORT_CHARS) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns ``doc_id``, ``item_id`` and ``edits``, the least number of changed,
    missing or added characters, up to ``edit_share`` of the item's length.  Items
    with fewer than ``exact_below`` folded characters have to appear word for word, and are marked ``short``
    because ordinary texts may hold them too.  Null and empty texts match nothing.  Equal rows of ``docs`` or equal
    items give a row each.  Without items or documents the result is empty.
    """
    schema = "doc_id long, item_id long, edits long, short boolean"
    texts = documents(docs)
    found = [texts.mapInArrow(_search(items, edit_share, exact_below), schema) for items in _passes(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item but short ones, all columns kept; rows without a doc_id stay."""
    return docs.join(benchmark_matches(docs, benchmark).where("NOT short").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
