"""Spark session settings suited to the survey jobs.

On a cluster the session comes from the platform; ``configure`` only applies
SQL settings. ``local_session`` builds a single-machine session for development.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions (one tow may hold a tenth of all catch rows) and switch joins to
    # broadcast when a side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "smolt") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # Checkpoint files of tables no longer referenced are removed by the context cleaner.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in SQL_SETTINGS.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
