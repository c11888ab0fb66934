"""Groups of documents with equal texts, by distributed radix partitioning.

Texts are split by their leading bytes, most significant first: documents whose
bytes agree so far share a group, a group of one is finished, and so is a group
whose texts have ended.  Equality is decided on the bytes themselves, never on a
digest.  The number of bytes looked at grows with every step, so even very long
texts need few steps.  The length of a text leads its bytes: only texts of one
length can be equal, and all members of a group then end together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm.words import documents
from minutebars.session import materialize

FIRST_BYTES = 64
GROWTH = 16
MOST_BYTES = 1 << 24


def equal_texts(docs: DataFrame) -> DataFrame:
    """Say for every document how many have exactly its text and which of them stays.

    Returns one row per row of ``docs`` with a doc_id: ``doc_id``, ``text_sha256``,
    ``keep_id`` (largest doc_id of its group), ``group_size`` and ``kept``,
    which is true for one row of each group.  Null texts count as empty and
    equal each other.  Rows that repeat a doc_id are separate documents; where
    they hold the largest doc_id of a group, one of them stays.

    ``docs`` is read once for every step, and only the bytes that a step looks at are moved.
    The digest tells rows that repeat a doc_id apart.
    """
    size = F.octet_length("text").alias("size")
    texts = documents(docs).select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"), size)

    def piece(begin: int, length: int) -> Column:
        return F.substring(F.encode("text", "utf-8"), begin + 1, length).alias("piece")

    rows = materialize(
        texts.groupBy("doc_id", "text_sha256", "size", piece(0, FIRST_BYTES)).agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("row", F.monotonically_increasing_id()), "texts")
    # All texts of one length and beginning; a group is named after its first row.
    pieces = rows.withColumn("group", F.col("size"))
    finished, begin, length = [], FIRST_BYTES, FIRST_BYTES * (GROWTH - 1)
    while True:
        groups = pieces.groupBy("group", "piece").agg(
            F.min("row").alias("next"), F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("group_size"),
            F.max("doc_id").alias("keep_id")).where("rows > 1").drop("rows")
        members = materialize(pieces.join(groups, ["group", "piece"]).select(
            "row", "doc_id", "text_sha256", "size", "copies", F.col("next").alias("group"), "group_size", "keep_id"), "radix")
        finished.append(members.where(F.col("size") <= begin))
        going = members.where(F.col("size") > begin).drop("group_size", "keep_id")
        if going.isEmpty():
            break
        # Merged whatever the sizes, so that no text is ever sent to all machines; rows that are equal in all columns are one.
        pieces = texts.where(F.col("size") > begin).select("doc_id", "text_sha256", piece(begin, length)).hint("merge").join(
            going, ["doc_id", "text_sha256"]).distinct()
        begin, length = begin + length, min(length * GROWTH, MOST_BYTES)
    equal = reduce(DataFrame.unionByName, finished).select("row", "group_size", "keep_id")
    found = rows.join(equal, "row", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select("doc_id", "text_sha256", keep_id.alias("keep_id"), F.coalesce("group_size", "copies").alias("group_size"),
                        ((keep_id == F.col("doc_id")) & (F.col("copy") == 1)).alias("kept"))
