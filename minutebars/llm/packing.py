"""Pack documents into training sequences of a fixed length, in one pass and bounded space.

Every partition keeps a fixed number of open sequences.  A document goes where it
leaves the least room (best fit).  If it fits nowhere, the fullest open sequence is
topped up with its beginning and given out, and its rest is placed anew.  At the
end of a partition the open sequences are merged into full ones; what is still
left, less than one sequence a partition, is merged across partitions.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.tokens import encoder
from minutebars.llm.words import all_documents, slices
from minutebars.session import materialize

OPEN_SEQUENCES = 64
#: Leftovers of so many partitions are merged in one group.
MERGED_PARTITIONS = 1024
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "leftover boolean")


class Packer:
    """Places pieces (anything with a length that can be sliced) into sequences of ``size``."""

    def __init__(self, size: int, open_sequences: int = OPEN_SEQUENCES):
        self.size, self.most = size, open_sequences
        self._room: list[tuple[int, int]] = []  # room left and number of each open sequence, least room first
        self._held: dict[int, list] = {}
        self._next = 0

    def _put(self, at: int, piece) -> list | None:
        """Add a piece to the ``at``-th open sequence; give the sequence out if that fills it."""
        room, number = self._room.pop(at)
        self._held[number].append(piece)
        if len(piece) == room:
            return self._held.pop(number)
        insort(self._room, (room - len(piece), number))
        return None

    def add(self, piece) -> Iterator[list]:
        """Place a piece, cut where needed, and yield the sequences that this fills."""
        while len(piece) >= self.size:
            yield [piece[:self.size]]
            piece = piece[self.size:]
        while len(piece):
            at = bisect_left(self._room, (len(piece), -1))
            if at == len(self._room) and len(self._room) < self.most:
                insort(self._room, (self.size, self._next))
                self._held[self._next] = []
                self._next += 1
                at = len(self._room) - 1
            if at < len(self._room):
                full, piece = self._put(at, piece), piece[:0]
            else:
                room = self._room[0][0]
                full, piece = self._put(0, piece[:room]), piece[room:]
            if full:
                yield full

    def close(self) -> Iterator[list]:
        """Merge the open sequences; all but the last are full."""
        pieces = [piece for _, number in self._room for piece in self._held[number]]
        self._room, self._held = [], {}
        sequence, room = [], self.size
        for piece in pieces:
            while len(piece):
                sequence.append(piece[:room])
                piece, room = piece[room:], room - len(sequence[-1])
                if not room:
                    yield sequence
                    sequence, room = [], self.size
        if sequence:
            yield sequence


class _Piece:
    """A stretch of a document's ids."""

    def __init__(self, doc_id: int | None, ids: np.ndarray, start: int, end: int):
        self.doc_id, self.ids, self.start, self.end = doc_id, ids, start, end

    def __len__(self) -> int:
        return self.end - self.start

    def __getitem__(self, part: slice) -> _Piece:
        start, end, _ = part.indices(len(self))
        return _Piece(self.doc_id, self.ids, self.start + start, self.start + max(start, end))


def _pack(vocabulary: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        packer, rows = Packer(size), []

        def give(sequences: Iterator[list[_Piece]]) -> None:
            nonlocal sequence_id
            for sequence in sequences:
                offset, filled = 0, sum(map(len, sequence))
                for p in sequence:
                    rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids[p.start:p.end].tobytes()), len(p.ids),
                                 sequence_id, offset, filled < size))
                    offset += len(p)
                sequence_id += 1

        def table() -> pa.RecordBatch:
            names = [column.split()[0] for column in _PIECES.split(", ")]
            doc_ids, *others = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *map(pa.array, others)], names)

        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                for doc_id, found in zip(part["doc_id"].to_pylist(), encoder(vocabulary).encode(part["text"])):
                    ids = np.append(found, np.uint32(end_id)).astype("<u4")
                    give(packer.add(_Piece(doc_id, ids, 0, len(ids))))
                if rows:
                    yield table()
                    rows = []
        give(packer.close())
        if rows:
            yield table()
    return run


def _merge(size: int):
    def run(table: pa.Table) -> pa.Table:
        """Put whole leftovers together, the largest first, each where it leaves the least room."""
        pieces = table.select(["sequence_id", "length", "offset"]).to_pandas()
        lengths = pieces.groupby("sequence_id")["length"].sum().sort_index().sort_values(ascending=False, kind="stable")
        room: list[tuple[int, int]] = []
        moved = {}
        for sequence, length in lengths.items():
            at = bisect_left(room, (length, -1))
            left, target = room.pop(at) if at < len(room) else (size, sequence)
            moved[sequence] = (target, size - left)
            insort(room, (left - length, target))
        changed = {"offset": pieces["offset"] + pieces["sequence_id"].map(lambda s: moved[s][1]),
                   "sequence_id": pieces["sequence_id"].map(lambda s: moved[s][0])}
        return pa.table([pa.array(changed[c], pa.int64()) if c in changed else table[c] for c in table.column_names], table.column_names)
    return run


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode all texts, append ``end_id`` to each and pack them into sequences of at most ``size`` ids.

    Returns one row for each piece of a document: ``doc_id``, ``start`` and ``length``
    of the piece in the document's ids, ``ids_crc32``, ``doc_tokens`` (the document's
    number of ids), ``sequence_id`` and ``offset`` in the sequence.  Every id lies in
    exactly one piece, and a sequence has no gaps.  Null and empty texts have only the
    end id.  Rows that repeat a doc_id are packed each, and so are rows without one.
    """
    pieces = materialize(all_documents(docs).mapInArrow(_pack(vocabulary, end_id, size), _PIECES), "packed_pieces")
    group = F.expr(f"(sequence_id >> 32) div {MERGED_PARTITIONS}")
    merged = pieces.where("leftover").groupBy(group).applyInArrow(_merge(size), _PIECES)
    return pieces.where("NOT leftover").unionByName(merged).drop("leftover")
