"""Decisions of the pipeline's stages, and the whole of it over small and empty tables."""

import random

import pytest

import corpus_pipeline
from minutebars.llm import queries


def words(rng, n):
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture
def corpus(make, spark, tmp_path):
    """Write made-up tables: sentences are good, rows of digits are bad."""
    def write(docs, labels, items):
        make(docs).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)
    return write


def test_empty_texts_are_of_low_quality(make, spark, tmp_path):
    docs = make([(i, f"some words of text {i} " * 5) for i in range(8)] + [(20, None), (21, ""), (None, "")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).collect()}
    assert left.isdisjoint({20, 21}) and None in left


def test_every_stage_drops_what_it_should(spark, corpus):
    rng = random.Random(6)
    good = {i: words(rng, 80) for i in range(40)}
    bad = {100 + i: " ".join(str(rng.randrange(10 ** 6)) for _ in range(80)) for i in range(40)}
    item = words(rng, 20)
    extra = {200: good[0], 201: good[1] + " more", 202: f"{words(rng, 40)} {item} {words(rng, 40)}", 203: ""}
    folder = corpus([*good.items(), *bad.items(), *extra.items()], [(i, 1) for i in good] + [(i, 0) for i in bad], [(1, item)])
    docs, dropped = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        dropped.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()})
        docs = left
    assert dropped == [set(bad) | {203}, {0}, {201}, {202}]
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == set(good) - {0} | {200}
