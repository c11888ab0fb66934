"""Writers of the raw layer, run logs and reports.

Every writer is idempotent per unit of work: parts and
runs are partition values written with dynamic partition overwrite, so a
rerun replaces exactly what it rewrites and leaves everything else alone.
Each writer has a reader that gives back the rows with their declared
types (codes keep leading zeros because partition values are read with an
explicit schema, never inferred).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from minutebars.schemas import RAW_BARS, _struct

PARQUET_OPTIONS = {"compression": "zstd"}

RAW_PART_SCHEMA = _struct(
    "trade_time ts, open double, close double, high double, low double, vol long, amount long, "
    "trade_date string, page_offset long, ts_code string, range_label string"
)
RAW_PART_COLUMNS = [f.name for f in RAW_PART_SCHEMA.fields]


def _dynamic(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def _exists(spark: SparkSession, root: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def write_raw_parts(raw: DataFrame, root: str) -> None:
    """One part per instrument and requested range (``ts_code``, ``range_label``).

    Rewriting a request replaces only its own part.  A request is one
    instrument over a bounded range, so a task can hold it, and each part is one
    file.
    """
    n = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = raw.select(*RAW_PART_COLUMNS).repartition(n, "ts_code", "range_label") \
        .sortWithinPartitions("ts_code", "range_label", "trade_time")
    _dynamic(ordered).partitionBy("ts_code", "range_label").options(**PARQUET_OPTIONS).parquet(root)


def read_raw_parts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_PART_SCHEMA).parquet(root)


def write_run_log(rows: DataFrame, run_id: str, root: str) -> None:
    """Append one run's rows under ``run_id``; rewriting a run replaces only that run."""
    _dynamic(rows.withColumn("run_id", F.lit(run_id))).partitionBy("run_id") \
        .options(**PARQUET_OPTIONS).parquet(root)


def read_run_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("run_id", StringType(), True)])
    return spark.read.schema(full).parquet(root)


def as_report_text(df: DataFrame) -> DataFrame:
    """Every column as report text: ISO dates, second timestamps, empty for unknown."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType.typeName()
        if kind in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif kind == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif kind == "array":
            c = F.array_join(c, ";")
        c = F.coalesce(c.cast("string"), F.lit(""))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv_report(df: DataFrame, path: str, order: list[str]) -> None:
    """A CSV report with header, rows in ``order`` across its ordered part files."""
    as_report_text(df).orderBy(*order).write.mode("overwrite").option("header", True) \
        .option("escape", '"').csv(path)


def read_csv_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def write_json_summary(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


EXTRACT_SCHEMA = _struct(
    "trade_time ts, open double, high double, low double, close double, volume long, amount double"
)
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]


def write_extracts(bars: DataFrame, empty_requests: DataFrame, root: str) -> None:
    """One CSV extract per request under ``file_name=<name>``, ``trade_time`` first.

    Requests with bars are written in one job, each as one file sorted by
    time.  Requests without bars get a header-only extract, all in a second
    single job: one text line (the header) per empty request, partitioned by
    request, which a CSV reader with a header reads as zero rows.
    """
    spark = bars.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = bars.select("file_name", *EXTRACT_COLUMNS).repartition(n, "file_name") \
        .sortWithinPartitions("file_name", "trade_time")
    _dynamic(data).partitionBy("file_name").option("header", True).csv(root)
    headers = empty_requests.select("file_name").distinct().select(
        "file_name", F.lit(",".join(EXTRACT_COLUMNS)).alias("value")
    )
    _dynamic(headers).partitionBy("file_name").text(root)


def read_extracts(spark: SparkSession, root: str) -> DataFrame:
    """All extracts with the ``file_name`` each came from."""
    schema = StructType(list(EXTRACT_SCHEMA.fields) + [StructField("file_name", StringType(), True)])
    return spark.read.schema(schema).option("header", True).csv(root)


def write_mirror(raw: DataFrame, root: str) -> None:
    """Copy raw rows into a mirror dataset, one partition per part file; other parts stay."""
    n = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = raw.withColumn("part", F.col("part_file")).repartitionByRange(n, "part", "row_pos")
    _dynamic(rows).partitionBy("part").options(**PARQUET_OPTIONS).parquet(root)


def write_withdrawn(contents: DataFrame, parts: str) -> None:
    """Add to the list of withdrawn parts, which lies in the folder of parts itself; the parts stay where they are."""
    contents.coalesce(1).write.mode("append").json(f"{parts.rstrip('/')}/withdrawn")


def read_withdrawn(spark: SparkSession, parts: str) -> DataFrame:
    """The withdrawn parts of a folder with what they held (``part_file``, ``rows``, ``content``)."""
    listed = f"{parts.rstrip('/')}/withdrawn"
    if _exists(spark, listed):
        return spark.read.schema("part_file string, rows long, content decimal(38,0)").json(listed)
    # Spark sees that this holds nothing and leaves out the joins with it.
    return spark.sql("SELECT string(NULL) AS part_file, bigint(NULL) AS rows, CAST(NULL AS decimal(38,0)) AS content WHERE false")


def write_mirror_receipts(receipts: DataFrame, root: str) -> None:
    """Store the receipts of mirrored parts; a part that is mirrored again replaces its receipt."""
    n = int(receipts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = receipts.withColumn("part", F.col("raw_file")).repartition(n, "part")
    _dynamic(rows).partitionBy("part").options(**PARQUET_OPTIONS).parquet(root)


def read_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows held by a mirror (none when it does not exist yet)."""
    schema = StructType(list(RAW_BARS.fields) + [StructField("part", StringType(), True)])
    if not _exists(spark, root):
        return spark.createDataFrame([], RAW_BARS)
    return spark.read.schema(schema).parquet(root).drop("part")
