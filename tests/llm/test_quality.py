"""The quality network: gradients against differences, and texts that were not learned."""

import random

import numpy as np
import pytest

from minutebars.llm import quality


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    chunks = rng.integers(0, 256, (3, 2, quality.CHUNK + quality.WIDTH - quality.STEP), np.uint8)
    labels = np.array([0, 1, 1], np.float32)
    weights = {k: w.astype(np.float64) for k, w in quality.initial(1).items()}
    _, slope = quality.gradients(weights, chunks, labels)
    for name, w in weights.items():
        for at in [np.unravel_index(i, w.shape) for i in rng.integers(0, w.size, 4)]:
            kept, losses = w[at], []
            for change in (1e-5, -1e-5):
                w[at] = kept + change
                losses.append(quality.gradients(weights, chunks, labels)[0])
            w[at] = kept
            assert slope[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=2e-4)


def test_long_texts_are_seen_whole():
    weights = quality.initial(2)
    text = bytes(random.Random(0).choices(b"abc def", k=quality.SLAB * quality.STEP * 2 + 77))
    whole = quality._runs(weights, quality._padded(np.frombuffer(text, np.uint8))) @ weights["filter"]
    halves = whole.reshape(-1, quality.CHUNK // quality.STEP // 2, quality.FILTERS).max(axis=1)
    found = quality._pooled(weights, np.frombuffer(text, np.uint8))
    assert np.allclose(found, np.maximum(halves[:-1], halves[1:]), atol=1e-4)


def test_held_out_texts_and_odd_rows(make, spark):
    # Made-up good and bad texts: sentences of many words against a few shouted or repeated ones.
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(500)]
    good = lambda: " ".join(rng.choices(words, k=rng.randrange(10, 300)))
    bad = lambda: rng.choice([" ".join(rng.choices(words, k=60)).upper(), (rng.choice(words) + " ") * 80,
                              " $$ ".join(rng.choices(words, k=40))])
    rows = [(i, (good if i % 2 else bad)()) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, label int")
    weights = quality.fit(make(rows), labels)
    found = {r.doc_id: r.score for r in quality.quality_scores(make(rows[300:]), weights).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(300, 400)]) >= 0.93
    odd = quality.quality_scores(make([(1, None), (1, ""), (2, "é"), (None, "x")]), weights).collect()
    assert sorted(r.doc_id for r in odd) == [1, 1, 2] and all(0 <= r.score <= 1 for r in odd)
    assert quality.quality_scores(make([]), weights).count() == 0
    assert quality.fit(make(rows), labels.limit(0)) is None
