"""Read the stored tables of a dataset folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_with_stored_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and keep where each row is stored.

    ``_src_file`` and ``_src_row`` order rows as they are stored (file path,
    then row within the file), which is what "last in stored order" means for
    tables without an explicit sequence column.
    """
    return read_table(spark, data_dir, name).select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )
