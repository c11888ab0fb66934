"""Corpus jobs over a folder of tables; each function takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.llm import contamination, copies, jaccard, packing, personal_data, quality, relative_lz
from minutebars.llm import token_files, urls, whitening
from minutebars.llm.tokens import tokenizer_file
from minutebars.sources.tables import table_path

#: Which parts of the web the corpus takes: host, start of the path and verdict.
ADDRESS_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out() -> Column:
    """A third of all documents, told by their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others, and of how many each is one directly."""
    return jaccard.similar_groups(_read(spark, data_dir, "documents"), count_links=True)


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of what is left of it."""
    found = relative_lz.remove_copied_passages(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the corpus may take, and by which rule."""
    pages = _read(spark, data_dir, "pages")
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return urls.judge(pages, rules, urls.alias_links(pages))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, up to small changes."""
    return contamination.benchmark_matches(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data, with counts by kind."""
    found = personal_data.personal_data(_read(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(listed(of(*personal_data.CERTAIN)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have exactly the same text, and which one of them stays."""
    found = copies.equal_texts(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files and list what reading them back gives for each document."""
    folder, files = token_files.write_token_files(_read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(folder, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from labelled ones."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    weights = quality.fit(docs, labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label")))
    return quality.quality_scores(docs, weights).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 main axes of all, each scaled to a variance of one."""
    found = whitening.whiten(_read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
