"""Remove passages that documents copy from earlier ones, by relative Lempel-Ziv parsing.

The documents with smaller ids are the reference text of each document.  A
document is factored against them: greedily, the longest stretch that some
earlier document holds becomes a factor, and words that nobody had before stay
as they are.  Only factors of ``factor_words`` words or more count.

The reference is indexed in blocks.  Every window of ``factor_words`` words
belongs to the block around its seed, the run of SEED_WORDS words in it with the
smallest hash.  The choice depends on the window's words alone, so equal windows
have equal seeds wherever they stand, and one index entry covers all neighbouring
windows with one seed.  Equal blocks settle all their windows at once.  Blocks
with one seed but different words around it, as at the ends of a copied passage,
are compared window by window.  All of this are grouped minima, so a passage that
a third of all documents share is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.words import documents, run_hash, slices, words_of
from minutebars.session import materialize

SEED_WORDS = 25
_PLACE = np.uint64((1 << 28) - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    least, reach = values, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[:len(least) - width + reach], least[width - reach:])


def _index_blocks(window: int):
    """Index entries of each text: seed, hash of the block, its first window and number of windows."""
    seed_words = min(SEED_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                words = words_of(batch["text"].slice(start, stop - start))
                running = words.running()
                counts = np.diff(words.bounds)
                starts = np.flatnonzero(
                    np.arange(len(words.hashes)) + window <= np.repeat(words.bounds[1:], counts))
                if not len(starts):
                    continue
                at = np.arange(len(words.hashes) - seed_words + 1)
                seeds = run_hash(running, at, at + seed_words)
                # Hash in the upper bits, place in the lower ones: the least value names the first smallest seed.
                chosen = _sliding_least((seeds & ~_PLACE) | at.astype(np.uint64), window - seed_words + 1)[starts] & _PLACE
                heads = np.flatnonzero(np.diff(chosen, prepend=_PLACE))
                tails = np.append(heads[1:], len(starts)) - 1
                first, last = starts[heads], starts[tails]
                doc = np.searchsorted(words.bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.asarray(batch["doc_id"])[start + doc]), pa.array((first - words.bounds[doc]).astype(np.int32)),
                    pa.array((last - first + 1).astype(np.int32)), pa.array(seeds[chosen[heads].astype(int)].view(np.int64)),
                    pa.array(run_hash(running, first, last + window).view(np.int64))],
                    ["doc_id", "start", "windows", "seed", "block"])
    return run


def _windows(window: int):
    """Hashes of single windows of the blocks listed for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                running = words_of(batch["text"].slice(row, 1)).running()
                blocks = batch["blocks"][row].values
                size = np.asarray(blocks.field("windows"))
                at = np.repeat(np.asarray(blocks.field("start")) - np.cumsum(size) + size, size) + np.arange(size.sum())
                seed = np.repeat(np.asarray(blocks.field("seed")), size)
                inside = at + window < len(running)
                at, seed = at[inside], seed[inside]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), batch["doc_id"][row].as_py())), pa.array(at.astype(np.int32)), pa.array(seed),
                    pa.array(run_hash(running, at, at + window).view(np.int64))], ["doc_id", "start", "seed", "hash"])
    return run


def parse(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Greedy factors (start, length, source) from copied stretches (start, end, source).

    Stretches of one source that overlap are one stretch first, so that factors
    run over the boundaries of index blocks.  Every word in a stretch is covered.
    """
    joined: list[list[int]] = []
    for source, start, end in sorted((s, a, b) for a, b, s in spans):
        if joined and joined[-1][2] == source and start < joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end, source])
    factors, done, i = [], 0, 0
    joined.sort()
    while i < len(joined):
        done = max(done, joined[i][0])
        best = joined[i]
        while i < len(joined) and joined[i][0] <= done:
            best = max(best, joined[i], key=lambda x: x[1])
            i += 1
        if best[1] > done:
            factors.append((done, best[1] - done, best[2]))
            done = best[1]
    return factors


_FACTORS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64())]))


def _factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            sizes, removed, kept, listed = [], [], [], []
            for text, spans in zip(part["text"].to_pylist(), part["spans"]):
                words = text.encode().split()
                factors = []
                if spans.is_valid:
                    columns = [spans.values.field(c).to_pylist() for c in ("start", "end", "source")]
                    factors = [(a, min(n, len(words) - a), s) for a, n, s in parse(list(zip(*columns))) if a < len(words)]
                sizes.append(len(words))
                if factors:
                    stays = np.ones(len(words), bool)
                    for a, n, _ in factors:
                        stays[a:a + n] = False
                    words = list(compress(words, stays.tolist()))
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
                listed.append([dict(zip(("start", "length", "source"), f)) for f in factors])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string()), pa.array(listed, _FACTORS)],
                                             ["doc_id", "n_words", "n_removed", "text", "factors"])


def remove_copied_passages(docs: DataFrame, factor_words: int = 50) -> DataFrame:
    """Cut from every document the passages of ``factor_words`` words or more that an earlier one holds.

    Returns for every row with a doc_id: ``doc_id``, ``n_words``, ``n_removed``,
    ``text`` (kept words joined by one space) and ``factors``, the copied stretches
    as ``start`` and ``length`` in words and a ``source`` doc_id that holds them.
    Words are runs of anything but ASCII white space and are compared as written.
    Sources are judged on the whole input, not on what is left of them, and are
    documents with a smaller doc_id; a passage repeated within one document stays.
    Null and empty texts have no words.  Rows that repeat a doc_id share their
    factors.
    """
    texts = documents(docs)
    index = materialize(texts.mapInArrow(_index_blocks(factor_words),
                                         "doc_id long, start int, windows int, seed long, block long"), "reference_index")
    blocks = index.groupBy("seed", "block").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest"))
    seeds = blocks.groupBy("seed").agg(F.count(F.lit(1)).alias("variants"), F.min("source").alias("low"),
                                       F.max("latest").alias("high")).where("low < high").drop("low", "high")
    shared = blocks.join(seeds, "seed").where("variants > 1 OR source < latest").drop("latest")
    met = materialize(index.join(shared, ["seed", "block"]).drop("block"), "shared_blocks")

    whole = met.where("doc_id > source").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + factor_words - 1).alias("end"), "source")
    listed = met.where("doc_id = source AND variants > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "seed")).alias("blocks"))
    windows = materialize(texts.join(listed, "doc_id").select("doc_id", "text", "blocks")
                          .mapInArrow(_windows(factor_words), "doc_id long, start int, seed long, hash long"), "windows")
    sources = windows.groupBy("seed", "hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest"))
    single = windows.join(sources.where("source < latest"), ["seed", "hash"]).where("doc_id > source").select(
        "doc_id", "start", (F.col("start") + factor_words).alias("end"), "source")
    spans = whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "source")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _factor, "doc_id long, n_words long, n_removed long, text string, "
                 "factors array<struct<start: long, length: long, source: long>>")
