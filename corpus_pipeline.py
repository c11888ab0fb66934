"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, makes one decision about
them and drops what it rejects; the last one packs what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.llm import contamination, copies, jaccard, packing, quality
from minutebars.llm.tokens import tokenizer_file
from minutebars.session import materialize
from minutebars.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents by id; rows without an id cannot be rejected and stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, learned from the labelled ones, rates as bad, empty ones included."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(docs, quality.fit(docs, labels))
    return _without(docs, scores.where("score < 0.5"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group with one text."""
    found = copies.equal_texts(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("stays"))
    return _without(docs, found.where("NOT stays"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, jaccard.similar_groups(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("equal_texts", drop_equal_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the output of each is written before the next one reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
