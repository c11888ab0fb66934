"""Session settings the jobs rely on, and the shared folder for their intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, which every executor must be able to reach.

    It is the one named by ``spark.checkpoint.dir`` or set with
    ``SparkContext.setCheckpointDir``.  A local session without either keeps
    its tables under its own warehouse folder; on a cluster a missing setting
    is an error, because a folder of one machine would lose data.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Name a fresh folder under the shared folder for one job's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor costs a re-read, not a recomputation)
    and computes the frame exactly once; the read-back carries file sizes,
    so AQE can size joins against it.  The tables stay until the owner of the
    folder clears it, since returned frames may still read them.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
