"""Words of whole Arrow text columns as NumPy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).  Words
and runs of words are told apart by 64-bit polynomial hashes, which come from
running sums, so a hash of any length costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
_BYTE_BASE = 0x9E3779B97F4A7C15
_BYTE_INVERSE = pow(_BYTE_BASE, -1, 1 << 64)
_WORD_BASE = 0xD1342543DE82EF95
_WORD_INVERSE = pow(_WORD_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def all_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` as long and ``text``, null as empty, of every row, also of those without a doc_id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def documents(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read: ``doc_id`` as long and ``text``, null as empty.

    Other columns are ignored whatever their names.  Rows without a doc_id
    cannot be referred to in a result and are left out.
    """
    return all_documents(docs).where("doc_id IS NOT NULL")


def _power(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0..size-1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word hashes of several documents in a row; document i owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def running(self) -> np.ndarray:
        """Running sums from which ``run_hash`` takes the hash of any run of words."""
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _power(_WORD_BASE, len(self.hashes)), out=sums[1:])
        return sums


def run_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the word runs ``start:end``; equal runs have equal hashes wherever they stand."""
    return mix((running[end] - running[start]) * _power(_WORD_INVERSE, len(running))[start])


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES of text, so that memory does not follow the batch size."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, stop
        start = stop


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a text column; ``lower`` lower-cases A-Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(raw):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    if lower:
        raw = _LOWER[raw]
    inside = ~_IS_SPACE[raw]
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    first_byte, last_byte = inside.copy(), inside.copy()
    first_byte[1:] &= ~inside[:-1]
    last_byte[:-1] &= ~inside[1:]
    first_byte[filled], last_byte[last] = inside[filled], inside[last]
    starts, ends = np.flatnonzero(first_byte), np.flatnonzero(last_byte) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _power(_BYTE_BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_BYTE_INVERSE, len(raw))[starts])
    return Words(hashes, np.searchsorted(starts, bounds))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each document's sorted distinct ``size``-word shingles; a shorter document is one shingle, an empty one none."""
    running = words.running()
    counts = np.diff(words.bounds)
    at = np.arange(len(words.hashes))
    length = np.minimum(size, np.repeat(words.bounds[1:], counts) - at)
    grams = run_hash(running, at, at + length)
    stops = words.bounds[:-1] + np.maximum(counts - size + 1, np.minimum(counts, 1))
    return [np.unique(grams[a:b]) for a, b in zip(words.bounds[:-1], stops)]
