"""Writing report tables and intermediate results to shared storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` when set, else the session's warehouse folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, root: str) -> str:
    """Folder for a job's outputs and state over the tables in ``root``, below the shared folder.

    It is named after the whole path, so folders that share a last name share nothing.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha256(fs.makeQualified(folder).toString().encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/smolt/{folder.getName()}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def checkpointed(df: DataFrame) -> DataFrame:
    """The table written to the session's shared checkpoint folder, so that a lost executor costs no earlier work."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession) + "/checkpoints")
    return df.checkpoint()


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV, nulls written as ``NA``, replacing whatever was at ``path``.

    ``single_file`` coalesces to one partition; use it only for tables whose size
    is bounded by construction (report tables are bounded by sites x months x
    categories).
    """
    if single_file:
        df = df.coalesce(1)
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .csv(path)
    )


def write_parquet_table(df: DataFrame, path: str) -> None:
    """Parquet, replacing whatever was at ``path``."""
    df.write.mode("overwrite").parquet(path)
