"""Whiten embeddings: turn them onto the main axes of their spread and scale each axis to a variance of one.

Entries are rounded down to whole steps, so that their spread is a matter of integers and comes out
exactly, in whatever order partitions are added up.  It is counted on bits: a block of vectors is turned into
bit planes, one for each binary digit of each dimension, with the bits of 64 vectors in a word.  The sum of
products of two dimensions is then the number of vectors that have both bits, weighted by their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 64
LIFT = 1_000_000
# Vectors whose bits are packed together, and the most entries held at once for that.
BLOCK_ENTRIES = 1 << 22
# Entries beyond this many steps count as this many.
LARGEST = 1 << 60
# Variances below this share of the total are rounding and have no direction of their own.
NO_VARIANCE = 1e-10
_LIMB = 32


def steps_of(vector: Column) -> Column:
    """Entries as whole numbers: 64 steps to one, lifted by a million."""
    bounded = lambda c: F.greatest(F.least(F.floor(c.cast("double") * STEPS), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(vector, lambda c: bounded(c) + LIFT)


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps, of rows whose vector has finite entries only."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(vector.isNotNull() & finite).select("vec_id", steps_of(vector).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; vectors that end early go on with zeros."""
    sizes = np.diff(np.asarray(column.offsets, np.int64))
    found = np.full((len(column), width), LIFT, np.int64)
    found[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten(), np.int64)
    return found


def _bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes by binary digit and dimension, each with the bits of 64 rows in a word."""
    columns = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    columns[:, :len(values)] = values.T
    return np.stack([np.packbits(columns >> digit & 1 != 0, axis=1).view(np.uint64) for digit in range(bits)])


def _add(total: np.ndarray, counts: np.ndarray, digit: int) -> None:
    """Add ``counts * 2**digit`` to numbers kept in limbs of 32 bits, which no sum of longs overflows."""
    total[digit // _LIMB] += counts << (digit % _LIMB)
    for limb in range(digit // _LIMB, len(total) - 1):
        total[limb + 1] += total[limb] >> _LIMB
        total[limb] &= (1 << _LIMB) - 1


def _scatter(low: int, bits: int, width: int):
    """Sums of products of all dimensions, and in the last row their sums, of the vectors of a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limbs = (2 * bits + _LIMB) // _LIMB + 1
        total, vectors = np.zeros((limbs, width + 1, width), np.int64), 0
        size = max(64, BLOCK_ENTRIES // max(width * bits, 1))
        for batch in batches:
            for start in range(0, len(batch), size):
                block = _matrix(batch["x"].slice(start, size), width) - low
                vectors += len(block)
                planes = _bit_planes(block, bits)
                for digit, plane in enumerate(planes):
                    ones = np.bitwise_count(plane).sum(1, dtype=np.int64)
                    _add(total[:, width], ones, digit)
                    for i, words in enumerate(plane):
                        for other, both in enumerate(np.bitwise_count(planes & words).sum(2, dtype=np.int64)):
                            _add(total[:, i], both, digit + other)
        if vectors:
            i, j = np.indices(total.shape[1:], np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "vectors": np.full(len(i), vectors),
                                              "limbs": list(total.reshape(limbs, -1).T)})
    return run


@dataclass
class Whitening:
    """What the fitted vectors tell: their number, sums by dimension, axes and the variance along each."""

    vectors: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)


def fit(vectors: DataFrame) -> Whitening | None:
    """Fit on every distinct vector ``x`` once; None when there is none.

    Only the sums of products reach Spark's driver, whose number follows from the number of dimensions alone.
    """
    low, high, width = vectors.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.max(F.size("x"))).first()
    if not width:
        return None
    low, high = min(low, LIFT), max(high, LIFT)
    bits = max(1, (high - low).bit_length())
    parts = vectors.select("x").distinct().mapInArrow(
        _scatter(low, bits, width), "i int, j int, vectors long, limbs array<long>")
    limbs = [F.sum(F.get("limbs", F.lit(k))) for k in range((2 * bits + _LIMB) // _LIMB + 1)]
    found = parts.groupBy("i", "j").agg(F.sum("vectors"), F.array(*limbs)).collect()
    n, products = found[0][2], np.zeros((width + 1, width), object)
    for i, j, _, parts_of in found:
        products[i, j] = reduce(lambda value, limb: (value << _LIMB) + limb, reversed(parts_of), 0)
    lifted = products[width]
    centred = n * products[:width] - np.outer(lifted, lifted)
    covariance = (centred / (n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    trace = float(np.trace(centred) / (n * n))
    real = variances > NO_VARIANCE * trace
    variances, axes = variances[real], axes[:, real]
    scaled = axes / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances)))
    return Whitening(n, [int(s) + n * low for s in lifted], axes, variances, variances / trace if trace else variances,
                     float(error.max(initial=0)))


_WHITENED = "vec_id long, component int, deviation decimal(38,0), whitened double"


def _squares(centred: np.ndarray) -> list[int]:
    """Exact sums of squares by row, in longs where they fit."""
    largest = int(np.abs(centred).max(initial=0))
    if largest ** 2 * centred.shape[1] >= 1 << 63:
        centred = centred.astype(object)
    return [int(s) for s in (centred * centred).sum(1)]


def _project(model: Whitening, components: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, projection = len(model.sums), model.projection[:, :components]
        count = projection.shape[1]
        sums = np.array(model.sums, object)
        size = max(1, BLOCK_ENTRIES // max(width, 1))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                x = _matrix(part["x"], width)
                largest = model.vectors * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
                kind = np.int64 if largest < 1 << 63 else object
                centred = model.vectors * x.astype(kind) - sums.astype(kind)
                whitened = (centred / model.vectors).astype(float) @ projection
                deviation = np.repeat(np.array(_squares(centred), object), count)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.asarray(part["vec_id"]), count)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                    pa.array(deviation, pa.decimal128(38, 0)), pa.array(whitened.ravel())],
                    ["vec_id", "component", "deviation", "whitened"])
    return run


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Coordinates of every vector on the ``components`` main axes, each with a variance of one.

    Returns a row for each usable row of ``embeddings`` (``vec_id``, ``embedding``) and axis:
    ``vec_id``, ``component`` (from 1 by falling variance), ``n`` (distinct vectors
    fitted), ``deviation`` (squared distance from the mean, in steps and times n
    squared), ``whitened``, ``explained`` (the axis's share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity at most).

    Rows without a vector, or with a null or non-finite entry, are left out.  Equal vectors
    count once in the fit, however many rows have them.  Shorter vectors go on with zeros.  Along an axis
    without variance nothing can be scaled, so fewer vectors than dimensions give fewer
    axes, and a single distinct vector or an empty table gives no row.
    """
    vectors = usable(embeddings)
    model = fit(vectors)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    share = F.element_at(F.array(*[F.lit(float(e)) for e in model.explained[:components]]), F.col("component"))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(_project(model, components), _WHITENED).select(
        "vec_id", "component", F.lit(model.vectors).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
