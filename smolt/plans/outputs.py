"""Folders of yearly outputs, and notes beside them of what they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt import config as C
from smolt.sources.sinks import path_exists, write_csv_table
from smolt.sources.tables import input_state

#: Report tables with a row for each fish; all others are bounded by sites x months x categories.
FISH_TABLES = ("CHN_Chipps_FL", "RBT_Chipps_FL")
STATE = "made_from string, table_name string, rows bigint"


def year_folder(out_root: str, year: int) -> str:
    return f"{out_root.rstrip('/')}/report_{year}"


def made_from(spark: SparkSession, root: str, cfg: C.SurveyConfig) -> str:
    """What a report depends on: the state of its input files, and the settings."""
    return f"{input_state(spark, root)} {cfg!r}"


def write_report_table(df: DataFrame, folder: str, name: str) -> None:
    write_csv_table(df, f"{folder}/{name}", single_file=name not in FISH_TABLES)


def note_state(spark: SparkSession, folder: str, year: int, source: str, counts: list[tuple[str, int]]) -> None:
    """Notes what a year's tables were made from and how many rows each has; to be written once all are complete."""
    rows = [(source, *c) for c in counts] or [(source, None, None)]
    spark.createDataFrame(rows, STATE).coalesce(1).write.mode("overwrite").parquet(f"{folder}/state_{year}")


def note_writing(spark: SparkSession, folder: str, year: int) -> None:
    """Notes that a year's tables are being replaced, so that they don't count as complete until they are."""
    note_state(spark, folder, year, "in writing", [])


def complete_tables(spark: SparkSession, folder: str, year: int, source: str) -> list[tuple[str, int]] | None:
    """(table, rows) of a year's tables if they are complete and made from ``source``, else None."""
    path = f"{folder}/state_{year}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    rows = spark.read.schema(STATE).parquet(path).filter(F.col("table_name").isNotNull()).collect()
    return [(r.table_name, r.rows) for r in rows] if rows and {r.made_from for r in rows} == {source} else None
