"""Write the token ids of a corpus to compact binary files and read them back.

Ids are stored in blocks of 128 by patched frame of reference: the block's least
id is subtracted, the rest is packed at a width that fits most of the block, and
the few larger values keep their upper bits in an exception list.

File layout, little-endian:
    8 bytes     magic ``PFORIDS2``
    blocks      packed bits, blocks of one width together
    exceptions  in the order of their blocks: a position byte and 4 upper bytes each
    index       16 bytes a block: start in the file (8), least id (4), width (1), exceptions (1), unused (2)
    documents   17 bytes each: doc_id (8), number of ids (8) and whether it has a doc_id (1)
    24 bytes    numbers of ids, blocks and documents
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.llm.tokens import encoder
from minutebars.llm.words import all_documents, slices
from minutebars.session import materialize, scratch_dir

MAGIC = b"PFORIDS2"
BLOCK = 128
#: The width is the least that fits this share of a block.
FITTING = 0.9
FILE_IDS = 1 << 22
_INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("unused", "<u2")])
_EXCEPTION = np.dtype([("position", "u1"), ("upper", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("ids", "<u8"), ("named", "u1")])


def pack(ids: np.ndarray, doc_ids: list[int | None], sizes: list[int]) -> bytes:
    """The content of a file with these ids, of which each document owns the next ``sizes`` ones."""
    count = -(-len(ids) // BLOCK)
    padded = np.zeros(count * BLOCK, np.uint32)
    padded[:len(ids)] = ids
    padded[len(ids):] = ids[-1] if len(ids) else 0
    blocks = padded.reshape(count, BLOCK)
    index = np.zeros(count, _INDEX)
    index["least"] = blocks.min(axis=1) if count else 0
    over = blocks - index["least"][:, None]
    place = int(np.ceil(FITTING * BLOCK)) - 1
    index["width"] = np.ceil(np.log2(np.partition(over, place, axis=1)[:, place].astype(np.float64) + 1)) if count else 0
    upper = (over.astype(np.uint64) >> index["width"][:, None].astype(np.uint64)).astype(np.uint32)
    index["exceptions"] = np.count_nonzero(upper, axis=1)
    parts, at = [MAGIC], len(MAGIC)
    for width in np.unique(index["width"]).tolist():
        rows = np.flatnonzero(index["width"] == width)
        used = -(-width // 8)
        bits = np.unpackbits(over[rows].astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4)[:, :, :used], axis=2,
                             bitorder="little")
        parts.append(np.packbits(bits[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little").tobytes())
        index["start"][rows] = at + np.arange(len(rows)) * (BLOCK // 8 * width)
        at += len(parts[-1])
    block, position = np.nonzero(upper)
    exceptions = np.zeros(len(block), _EXCEPTION)
    exceptions["position"], exceptions["upper"] = position, upper[block, position]
    parts.append(exceptions.tobytes())
    owners = np.zeros(len(doc_ids), _DOCUMENT)
    owners["doc_id"], owners["ids"] = [i or 0 for i in doc_ids], sizes
    owners["named"] = [i is not None for i in doc_ids]
    return b"".join([*parts, index.tobytes(), owners.tobytes(), np.array([len(ids), count, len(doc_ids)], "<u8").tobytes()])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids in a file and its documents (``doc_id``, number of ``ids``, and ``named`` if it has a doc_id)."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    total, count, owners = np.frombuffer(data, "<u8", 3, len(data) - 24).astype(int)
    at = len(data) - 24 - owners * _DOCUMENT.itemsize
    documents_ = np.frombuffer(data, _DOCUMENT, owners, at)
    index = np.frombuffer(data, _INDEX, count, at - count * _INDEX.itemsize)
    raw = np.frombuffer(data, np.uint8)
    out = np.zeros((count, BLOCK), np.uint32)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        body = raw[index["start"][rows].astype(int)[:, None] + np.arange(16 * int(width))]
        used = -(-int(width) // 8)
        bits = np.unpackbits(body, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        values = np.zeros((len(rows), BLOCK, 4), np.uint8)
        values[:, :, :used] = np.packbits(bits, axis=2, bitorder="little")
        out[rows] = values.view("<u4")[:, :, 0]
    number = index["exceptions"].astype(int)
    exceptions = np.frombuffer(data, _EXCEPTION, number.sum(), at - index.nbytes - number.sum() * _EXCEPTION.itemsize)
    block = np.repeat(np.arange(count), number)
    out[block, exceptions["position"]] |= exceptions["upper"] << index["width"][block].astype(np.uint32)
    return (out + index["least"][:, None]).reshape(-1)[:total], documents_


def _write(folder: str, vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part, number = TaskContext.get().partitionId(), 0
        ids, doc_ids, sizes = [], [], []

        def flush() -> pa.RecordBatch:
            # A repeated attempt of a task writes files of its own; only those in the returned rows count.
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(np.concatenate(ids), doc_ids, sizes))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": name, "ids": sum(sizes)}])

        for batch in batches:
            for start, stop in slices(batch["text"]):
                piece = batch.slice(start, stop - start)
                for doc_id, found in zip(piece["doc_id"].to_pylist(), encoder(vocabulary).encode(piece["text"])):
                    ids += [found, np.array([end_id], np.uint32)]
                    doc_ids.append(doc_id)
                    sizes.append(len(found) + 1)
                if sum(sizes) >= FILE_IDS:
                    yield flush()
                    number, ids, doc_ids, sizes = number + 1, [], [], []
        if doc_ids:
            yield flush()
    return run


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                with store.open_input_file(f"{root}/{name}") as source:
                    ids, owners = unpack(source.read())
                ends = np.cumsum(owners["ids"].astype(np.int64))
                data = memoryview(ids.astype("<u4").tobytes())
                starts = ends - owners["ids"].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(owners["doc_id"], mask=owners["named"] == 0), pa.array(starts + before), pa.array(owners["ids"].astype(np.int64)),
                    pa.array([bytes(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
    return run


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 1, folder: str | None = None) -> tuple[str, DataFrame]:
    """Encode all texts and write their ids, each text's followed by ``end_id``, in ascending doc_id order.

    Returns the folder and the list of its files: ``part`` and ``number`` (their
    order), ``file`` and ``ids`` (how many it holds).  Files take up at most about
    FILE_IDS ids and one text.  ``folder`` must be shared by all executors and is a
    fresh one of the session if not given.  Null texts are empty and have only the
    end id; rows that repeat a doc_id are written one after another, and rows without one behind all others.
    """
    folder = folder or scratch_dir(docs.sparkSession, "token_files")
    by_id = F.col("doc_id").asc_nulls_last()
    ordered = all_documents(docs).repartitionByRange(by_id).sortWithinPartitions(by_id, "text")
    files = ordered.mapInArrow(_write(folder, vocabulary, end_id), "part long, number long, file string, ids long")
    return folder, materialize(files, "token_file_list")


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers.
    """
    # The list has one short row a file, so a running sum over all of it is cheap.
    before = F.sum("ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids binary")

