"""Rate the quality of texts with a small convolutional network over their bytes, in NumPy.

Learned filters look at every second run of WIDTH bytes.  Their largest answers in
each chunk of a text go through a hidden layer, and the mean and the largest
hidden values over all chunks give one probability.  Chunks overlap by half and
cover the whole text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.words import documents, slices

WIDTH, STEP, CHUNK = 8, 2, 256
EMBEDDED, FILTERS, HIDDEN = 8, 32, 16
#: The network is fitted on at most so many documents of each label, and on so many evenly spaced chunks of each.
SAMPLE_DOCUMENTS, SAMPLE_CHUNKS = 1500, 8
STEPS, BATCH, RATE = 600, 64, 0.004
#: Positions that are convolved at once, to bound memory.
SLAB = 1 << 15

Weights = dict[str, np.ndarray]
_HALF = CHUNK // STEP // 2


def initial(seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    return {"embed": rng.normal(0, 1, (256, EMBEDDED)).astype(np.float32), "filter": draw(WIDTH * EMBEDDED, FILTERS),
            "filter_bias": np.zeros(FILTERS, np.float32), "hidden": draw(FILTERS, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN, np.float32), "out": draw(2 * HIDDEN, 1)[:, 0], "out_bias": np.zeros(1, np.float32)}


def _runs(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Embedded bytes of every run that the filters look at, a row each."""
    embedded = weights["embed"][data]
    return sliding_window_view(embedded, WIDTH, axis=-2)[..., ::STEP, :, :].swapaxes(-1, -2).reshape(
        *data.shape[:-1], -1, WIDTH * EMBEDDED)


def _padded(data: np.ndarray) -> np.ndarray:
    """Zeros behind a text, so that its runs fill whole half chunks, two at least."""
    halves = max(2, -(-len(data) // (STEP * _HALF)))
    return np.concatenate([data, np.zeros(halves * _HALF * STEP + WIDTH - STEP - len(data), np.uint8)])


def _pooled(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Largest answer of each filter in each chunk of a text."""
    data, halves = _padded(data), []
    for start in range(0, len(data) - WIDTH + STEP, SLAB * STEP):
        answers = _runs(weights, data[start:start + SLAB * STEP + WIDTH - STEP]) @ weights["filter"]
        halves.append(answers.reshape(-1, _HALF, FILTERS).max(axis=1))
    halves = np.concatenate(halves)
    return np.maximum(halves[:-1], halves[1:])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(weights: Weights, text: bytes) -> float:
    """Probability that a text is of good quality."""
    pooled = np.maximum(_pooled(weights, np.frombuffer(text, np.uint8)) + weights["filter_bias"], 0)
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    seen = np.concatenate([hidden.mean(axis=0), hidden.max(axis=0)])
    return float(_sigmoid(seen @ weights["out"] + weights["out_bias"][0]))


def gradients(weights: Weights, chunks: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Loss and its gradients for documents of equally many chunks, shaped (documents, chunks, bytes)."""
    docs, count, _ = chunks.shape
    runs = _runs(weights, chunks)
    answers = runs @ weights["filter"]
    at = answers.argmax(axis=2)
    pooled = np.take_along_axis(answers, at[:, :, None], axis=2)[:, :, 0] + weights["filter_bias"]
    hidden = np.tanh(np.maximum(pooled, 0) @ weights["hidden"] + weights["hidden_bias"])
    top = hidden.argmax(axis=1)
    seen = np.concatenate([hidden.mean(axis=1), np.take_along_axis(hidden, top[:, None], axis=1)[:, 0]], axis=1)
    p = _sigmoid(seen @ weights["out"] + weights["out_bias"])
    loss = -float(np.mean(labels * np.log(p + 1e-7) + (1 - labels) * np.log(1 - p + 1e-7)))

    back = ((p - labels) / docs).astype(np.float32)
    to_seen = back[:, None] * weights["out"]
    to_hidden = np.repeat(to_seen[:, None, :HIDDEN] / count, count, axis=1)
    np.put_along_axis(to_hidden, top[:, None], np.take_along_axis(to_hidden, top[:, None], axis=1) + to_seen[:, None, HIDDEN:],
                      axis=1)
    to_hidden *= 1 - hidden ** 2
    to_pooled = (to_hidden @ weights["hidden"].T) * (pooled > 0)
    # Only the run that gave a filter's largest answer takes part.
    doc, chunk = np.arange(docs)[:, None, None], np.arange(count)[None, :, None]
    chosen = runs[doc, chunk, at]
    to_runs = (to_pooled[..., None] * weights["filter"].T).reshape(-1, EMBEDDED)
    places = at[..., None] * STEP + np.arange(WIDTH)
    used = chunks[doc[..., None], chunk[..., None], places].ravel()
    to_embed = np.stack([np.bincount(used, to_runs[:, i], 256) for i in range(EMBEDDED)], axis=1)
    return loss, {
        "embed": to_embed, "filter": np.einsum("dcfw,dcf->wf", chosen, to_pooled), "filter_bias": to_pooled.sum(axis=(0, 1)),
        "hidden": np.maximum(pooled, 0).reshape(-1, FILTERS).T @ to_hidden.reshape(-1, HIDDEN),
        "hidden_bias": to_hidden.sum(axis=(0, 1)), "out": seen.T @ back, "out_bias": back.sum(keepdims=True)}


def train(chunks: np.ndarray, labels: np.ndarray, seed: int = 0) -> Weights:
    """Fit the network with Adam; every batch has both labels in equal parts."""
    rng, weights = np.random.default_rng(seed), initial(seed)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    groups = [rows for rows in (np.flatnonzero(labels == x) for x in (0, 1)) if len(rows)]
    for step in range(STEPS):
        rows = np.concatenate([rng.choice(group, BATCH // len(groups)) for group in groups])
        _, slope = gradients(weights, chunks[rows], labels[rows])
        for k, g in slope.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            change = (mean[k] / (1 - 0.9 ** (step + 1))) / (np.sqrt(square[k] / (1 - 0.99 ** (step + 1))) + 1e-7)
            weights[k] = (weights[k] - RATE * (1 - step / STEPS) * change).astype(np.float32)
    return weights


def sample_chunks(text: bytes) -> np.ndarray:
    """SAMPLE_CHUNKS chunks from the start to the end of a text."""
    data = _padded(np.frombuffer(text, np.uint8))
    size = CHUNK + WIDTH - STEP
    starts = np.linspace(0, (len(data) - size) // (STEP * _HALF), SAMPLE_CHUNKS).round().astype(int) * STEP * _HALF
    return np.stack([data[a:a + size] for a in starts])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = [sample_chunks(text.encode()).tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(cut, pa.binary())], ["label", "chunks"])


def fit(docs: DataFrame, labels: DataFrame) -> Weights | None:
    """Learn from labelled documents, equally many of both labels as far as they go.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad).  Of each label the
    SAMPLE_DOCUMENTS ids with the least hash are used, so the sample that reaches the
    driver has a fixed size at most.  Rows with nulls are not used.  None when no labelled text is left.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                                         F.col("label").cast("int").alias("label"))
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for x in (0, 1)]
    rows = (documents(docs).where("text <> ''").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("doc_id", "text", "label").mapInArrow(_cut, "label int, chunks binary").toPandas())
    if not len(rows):
        return None
    rows = rows.sort_values(["chunks", "label"], ignore_index=True)
    chunks = np.frombuffer(b"".join(rows["chunks"]), np.uint8).reshape(len(rows), SAMPLE_CHUNKS, -1)
    return train(chunks, rows["label"].to_numpy(np.float32))


def _rate(weights: Weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                rated = [score(weights, text.encode()) if text else 0.0 for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rated, pa.float64())], ["doc_id", "score"])
    return run


def quality_scores(docs: DataFrame, weights: Weights | None) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 bad to 1 good) for every row with a doc_id; empty and null texts have 0.

    Without weights, as nothing could be learned, all other texts have 0.5.
    """
    if weights is None:
        return documents(docs).select("doc_id", F.when(F.col("text") == "", 0.0).otherwise(0.5).alias("score"))
    return documents(docs).mapInArrow(_rate(weights), "doc_id long, score double")
