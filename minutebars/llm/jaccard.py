"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact and works on prefixes:

1. Documents form blocks of bounded size.  Every block sends its distinct
   shingles once, with a local count, to hash ranges, where document
   frequencies are summed; only shingles that occur in several documents are
   sent back.  A shingle of a third of all documents thus costs one entry a
   block, not one a document.
2. Shingles are ordered rarest first.  If two sets are similar enough, their
   prefixes in that order share a shingle, so only prefixes are joined.
3. Candidates must pass a length filter, a positional filter (what is left of
   both sets behind the shared shingle can still reach the threshold) and a
   suffix filter (counts of both sets by hash range), and are verified once.

Groups are found without a table of all pairs: equal sets are represented by
their smallest doc_id, every prefix shingle first joins its documents to a single
one of them, and the remaining pairs are joined only between groups that this has
not connected yet.

Every link lies inside a group, so links are counted there: a group is dealt into
tiles, and each two tiles compare all their sets at once.  That leaves a count for
each set and tile, never a row for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.components import connected_components
from minutebars.llm.words import documents, shingle_sets, slices, words_of
from minutebars.session import materialize

BLOCK_SHINGLES = 1 << 19
BLOCK_DOCUMENTS = (1 << 16) - 1
#: A group is dealt into tiles of about TILE_SETS sets, but into more than SPREAD_TILES only as memory demands.
TILE_SETS, SPREAD_TILES, MOST_TILE_SETS, MOST_TILE_SHINGLES = 128, 16, 1024, 1 << 20
_TILE_COLUMNS = 4096

# Rows between the steps: either the shingles that a block has in one hash range, or (where ids is set) the
# block's own documents.  Binary columns hold NumPy arrays.
_PACKED = pa.schema([("range", pa.int32()), ("block", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary()),
                     ("members", pa.binary()), ("ids", pa.binary()), ("digests", pa.binary())])
_PACKED_DDL = ("range int, block long, grams binary, counts binary, members binary, ids binary, digests binary")
_SETS_DDL = "doc_id long, size long, digest binary, shared binary, prefix array<struct<gram: long, rest: long>>"


def _planes(grams: np.ndarray) -> bytes:
    """Sorted shingles byte by byte, first all highest bytes: these repeat, so the shuffle can compress them."""
    return grams.view(np.uint8).reshape(-1, 8).T.tobytes()


def _grams(rows: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in rows["grams"].to_pylist()]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _block_rows(block: int, ids: list[int], sets: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets], np.uint32)
    grams = np.concatenate(sets)
    member = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    order = np.argsort(grams, kind="stable")
    grams, member = grams[order], member[order]
    first = np.ones(len(grams), bool)
    first[1:] = grams[1:] != grams[:-1]
    distinct, holder = grams[first], member[first]
    counts = np.diff(np.append(np.flatnonzero(first), len(grams))).astype(np.uint32)
    of_range = ((distinct >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(of_range)) + 1
    starts = np.concatenate([[0], cuts]).astype(int) if len(distinct) else []
    rows = [{"range": int(of_range[a]), "block": block, "grams": _planes(distinct[a:b]),
             "counts": counts[a:b].tobytes(), "members": holder[a:b].tobytes()}
            for a, b in zip(starts, [*starts[1:], len(distinct)])]
    digests = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
    rows.append({"range": block % ranges, "block": block, "grams": _planes(grams[~first]), "counts": sizes.tobytes(),
                 "members": member[~first].tobytes(), "ids": np.array(ids, np.int64).tobytes(), "digests": digests})
    return pa.RecordBatch.from_pylist(rows, _PACKED)


def _blocks(size: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, sets, held = [], [], 0
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                for doc_id, grams in zip(part["doc_id"].to_pylist(), shingle_sets(words_of(part["text"], True), size)):
                    ids.append(doc_id)
                    sets.append(grams)
                    held += len(grams)
                    if held >= BLOCK_SHINGLES or len(ids) == BLOCK_DOCUMENTS:
                        yield _block_rows(block, ids, sets, ranges)
                        block, ids, sets, held = block + 1, [], [], 0
        if ids:
            yield _block_rows(block, ids, sets, ranges)
    return run


def _array(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in rows[column].to_pylist() if x is not None), kind)


def _count_range(rows: pa.Table) -> pa.Table:
    """Sum the counts of one hash range and answer every block with those of its shingles that several documents have."""
    own = rows.filter(pc.is_valid(rows["ids"]))
    asked = rows.filter(pc.is_null(rows["ids"]))
    grams, counts = _grams(asked), _array(asked, "counts", np.uint32)
    members = _array(asked, "members", np.uint16)
    order = np.argsort(grams, kind="stable")
    first = np.ones(len(grams), bool)
    first[1:] = grams[order][1:] != grams[order][:-1]
    total = np.empty(len(grams), np.uint64)
    if len(grams):
        sums = np.add.reduceat(counts[order].astype(np.uint64), np.flatnonzero(first))
        total[order] = sums[np.cumsum(first) - 1]
    ends = np.cumsum([len(x) // 8 for x in asked["grams"].to_pylist()], dtype=int)
    answers = []
    for block, a, b in zip(asked["block"].to_pylist(), [0, *ends[:-1]], ends):
        keep = total[a:b] > 1
        if keep.any():
            answers.append({"block": block, "grams": _planes(grams[a:b][keep]), "counts": total[a:b][keep].tobytes(),
                            "members": members[a:b][keep].tobytes()})
    return pa.concat_tables([own, pa.Table.from_pylist(answers, _PACKED)])


def _prefixes(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        own = rows.filter(pc.is_valid(rows["ids"]))
        answers = rows.filter(pc.is_null(rows["ids"]))
        ids, sizes = _array(own, "ids", np.int64), _array(own, "counts", np.uint32).astype(np.int64)
        grams, total = _grams(answers), _array(answers, "counts", np.uint64)
        order = np.argsort(grams)
        again = _grams(own)
        total_again = total[order][np.searchsorted(grams, again, sorter=order)] if len(again) else total[:0]
        grams, total = np.concatenate([grams, again]), np.concatenate([total, total_again])
        member = np.concatenate([_array(answers, "members", np.uint16), _array(own, "members", np.uint16)])
        order = np.lexsort((grams, total, member))
        grams, member = grams[order], member[order].astype(np.int64)
        shared = np.bincount(member, minlength=len(ids))
        bounds = np.concatenate([[0], np.cumsum(shared)])
        # Shingles that only one document has come first in the order and can match nothing.
        position = np.arange(len(grams)) - bounds[member] + (sizes - shared)[member]
        prefix = np.where(sizes, sizes - (percent * sizes + 99) // 100 + 1, 0)
        digests = own["digests"].to_pylist()[0]
        out = []
        for i, doc_id in enumerate(ids.tolist()):
            a, b = bounds[i], bounds[i + 1]
            stop = a + np.searchsorted(position[a:b], prefix[i])
            out.append({"doc_id": doc_id, "size": int(sizes[i]), "digest": digests[16 * i:16 * i + 16],
                        "shared": np.sort(grams[a:b]).tobytes() if stop > a else None,
                        "prefix": [{"gram": g, "rest": r} for g, r in
                                   zip(grams[a:stop].view(np.int64).tolist(), (sizes[i] - position[a:stop]).tolist())]})
        return pa.Table.from_pylist(out, pa.schema([
            ("doc_id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()), ("shared", pa.binary()),
            ("prefix", pa.list_(pa.struct([("gram", pa.int64()), ("rest", pa.int64())])))]))
    return run


def _similar(percent: int):
    cuts = (np.arange(1, 16, dtype=np.uint64) << np.uint64(60))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, m, n in zip(batch["shared_a"], batch["shared_b"], batch["size_a"].to_pylist(),
                                  batch["size_b"].to_pylist()):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                need = -(-percent * (m + n) // (100 + percent))
                # Suffix filter: no more can be common than the smaller count in every hash range.
                in_a = np.diff(np.searchsorted(a, cuts), prepend=0, append=len(a))
                in_b = np.diff(np.searchsorted(b, cuts), prepend=0, append=len(b))
                in_a[-1], in_b[-1] = len(a) - in_a[:-1].sum(), len(b) - in_b[:-1].sum()
                common = np.minimum(in_a, in_b).sum()
                if common >= need:
                    common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= need)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(keep)), batch["b"].filter(pa.array(keep))],
                                             ["a", "b"])
    return run


def _need(percent: int, one: str, other: str):
    """Shingles that sets of these sizes must share: percent / (100 + percent) of their sum, rounded up."""
    return F.expr(f"({percent} * ({one} + {other}) + {99 + percent}) div {100 + percent}")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def side(end: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"),
                           F.col("shared").alias(f"shared_{end}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(percent), "a long, b long")


def _common(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``one`` shares with each of ``other``."""
    grams, column = np.unique(np.concatenate([*one, *other]), return_inverse=True)
    cut = sum(map(len, one))
    # Only shingles on both sides can be shared; the others get no column.
    both = np.zeros((2, len(grams)), bool)
    both[0, column[:cut]] = both[1, column[cut:]] = True
    both = both.all(axis=0)
    place = (np.cumsum(both) - 1)[column]
    row = np.concatenate([np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (one, other)])
    sides = []
    for part in (slice(None, cut), slice(cut, None)):
        rows, places = row[part][both[column[part]]], place[part][both[column[part]]]
        order = np.argsort(places, kind="stable")
        sides.append((rows[order], places[order]))
    common = np.zeros((len(one), len(other)))
    for start in range(0, int(both.sum()), _TILE_COLUMNS):
        width = min(_TILE_COLUMNS, int(both.sum()) - start)
        held = []
        for (rows, places), count in zip(sides, common.shape):
            a, b = np.searchsorted(places, [start, start + width])
            table = np.zeros((count, width), np.float32)
            table[rows[a:b], places[a:b] - start] = 1
            held.append(table)
        common += held[0] @ held[1].T
    return common


def _tile_links(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        # Rows that repeat a doc_id can bring the same set again.
        found = {digest: i for i, digest in enumerate(rows["digest"].to_pylist())}
        rows = rows.take(pa.array(found.values(), pa.int64()))
        tile = rows["tile"].to_numpy()
        ends = [np.flatnonzero(tile == t) for t in (rows["low"][0].as_py(), rows["high"][0].as_py())]
        sets = [np.frombuffer(x, np.uint64) for x in rows["shared"].to_pylist()]
        sizes, copies = rows["size"].to_numpy(), rows["copies"].to_numpy()
        links = np.zeros(len(sets), np.int64)
        one, other = ends
        if len(one) and len(other):
            need = -(-percent * (sizes[one][:, None] + sizes[other]) // (100 + percent))
            linked = _common([sets[i] for i in one], [sets[i] for i in other]) >= need
            if rows["low"][0].as_py() == rows["high"][0].as_py():
                np.fill_diagonal(linked, False)
            else:
                links[other] = copies[one] @ linked
            links[one] = linked @ copies[other]
        return pa.table({"digest": rows["digest"], "links": links}).filter(pa.array(links > 0))
    return run


def _links(firsts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """For each distinct set (``digest``) the number of documents with another set that is similar enough."""
    # A doc_id with several texts can link to itself, which no group shows.
    again = firsts.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("node"))
    labels = groups.union(again.join(groups, "node", "left_anti").select("node", F.col("node").alias("component")))
    # Only labels are written; the sets themselves move once, into their tiles.
    labels = materialize(labels, "group_labels")
    members = firsts.select("doc_id", "size").join(labels, F.col("doc_id") == F.col("node"))
    tiles = F.greatest(F.least(F.ceil(F.count(F.lit(1)) / TILE_SETS), F.lit(SPREAD_TILES)),
                       F.ceil(F.count(F.lit(1)) / MOST_TILE_SETS), F.ceil(F.sum("size") / MOST_TILE_SHINGLES))
    large = materialize(members.groupBy("component").agg(tiles.alias("tiles")).where("tiles > 1"), "large_groups")
    placed = labels.join(large, "component", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = firsts.drop("prefix").join(placed, F.col("doc_id") == F.col("node")).withColumn("tile", F.expr("pmod(xxhash64(digest), tiles)")).withColumn(
        "with", F.explode(F.expr("sequence(0L, tiles - 1)")))
    return (dealt.select("component", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"),
                         "tile", "digest", "size", "copies", "shared")
            .groupBy("component", "low", "high").applyInArrow(_tile_links(percent), "digest binary, links long")
            .groupBy("digest").agg(F.sum("links").alias("links")))


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, ranges: int | None = None,
                   count_links: bool = False) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs`` with a doc_id: ``doc_id``, ``n_shingles``
    (size of its set) and ``component_id``, the smallest doc_id it reaches by
    links.  With ``count_links`` there is also ``n_links``, the number of other rows
    that the row links to, equal texts included.  Words are lower-cased (A-Z); a text with fewer than ``shingle_words``
    words is a single shingle; an empty or null text has no shingle and no link.
    Rows that repeat a doc_id are one node with the links of all of them.  An
    empty table gives an empty result.  ``ranges`` is the number of hash ranges
    in which shingles are counted; by default it follows the session's shuffle
    partitions, so a range grows no more than any shuffle partition does.
    """
    spark = docs.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets = materialize(
        documents(docs).mapInArrow(_blocks(shingle_words, ranges), _PACKED_DDL)
        .groupBy("range").applyInArrow(_count_range, _PACKED_DDL)
        .groupBy("block").applyInArrow(_prefixes(percent), _SETS_DDL), "shingle_sets")

    alike = sets.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                                         F.count(F.lit(1)).alias("copies"))
    listed = sets.where(F.size("prefix") > 0)
    firsts = listed.join(alike.withColumnRenamed("first_id", "doc_id"), ["digest", "doc_id"])
    firsts = materialize(firsts.select("doc_id", "digest", "copies", "size", "shared", "prefix"), "representatives")
    entries = firsts.select("doc_id", "size", F.inline("prefix"))

    # One document of every shingle, that with the most left behind it, stands for the group at first.
    centres = entries.groupBy("gram").agg(
        F.max(F.struct((F.col("rest") / F.col("size")).alias("share"), (-F.col("doc_id")).alias("order"), "doc_id",
                       "size", "rest")).alias("centre"),
        F.min("size").alias("least_size"), F.count(F.lit(1)).alias("documents")).where("documents > 1")
    met = entries.join(centres, "gram")
    reach = F.least("rest", "centre.rest") >= _need(percent, "size", "centre.size")
    to_centre = met.where((F.col("doc_id") != F.col("centre.doc_id")) & reach).select(
        F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct()
    pairs = materialize(to_centre, "central_pairs")
    links = materialize(_verified(pairs, firsts, percent), "central_links")
    known = materialize(connected_components(links, "a", "b"), "central_groups")

    # What is left: pairs of documents that share a prefix shingle but are in different groups so far.  In every
    # pair at least one document is outside the group of the shingle's central document.
    own = F.coalesce(F.col("component"), F.col("doc_id"))
    grouped = entries.join(known, entries.doc_id == known.node, "left").select(
        "gram", "doc_id", "size", "rest", own.alias("label"))
    central = centres.select("gram", "least_size", F.col("centre.doc_id").alias("centre_id")).join(
        known, F.col("centre_id") == known.node, "left").select(
        "gram", "least_size", F.coalesce("component", "centre_id").alias("centre_label"))
    smallest = F.greatest("least_size", F.expr(f"({percent} * size + 99) div 100"))
    open_entries = materialize(
        grouped.join(central, "gram").withColumn("smallest", smallest)
        .where(F.col("rest") >= _need(percent, "size", "smallest")).drop("smallest", "least_size"), "open_entries")
    outside = open_entries.where("label <> centre_label").select(
        "gram", *(F.col(c).alias(f"{c}_x") for c in ("doc_id", "size", "rest", "label")))
    rest = outside.join(open_entries, "gram").where(
        (F.col("label_x") != F.col("label"))
        & ((F.col("label") == F.col("centre_label")) | (F.col("doc_id_x") < F.col("doc_id")))
        & (F.least("rest", "rest_x") >= _need(percent, "size", "size_x")))
    rest = rest.select(F.least("doc_id", "doc_id_x").alias("a"), F.greatest("doc_id", "doc_id_x").alias("b")).distinct()
    more = _verified(rest.join(pairs, ["a", "b"], "left_anti"), firsts, percent)

    groups = connected_components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more),
                                  "a", "b")
    classes = alike.join(groups, alike.first_id == groups.node, "left").select(
        "digest", "copies", F.coalesce("component", "first_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        classes = classes.join(_links(firsts, groups, percent), "digest", "left")
        columns.append(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))
    found = sets.select("doc_id", F.col("size").alias("n_shingles"), "digest").join(classes, "digest", "left")
    return found.select(*columns)
