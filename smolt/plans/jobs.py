"""Whole jobs: read raw tables, check them, and write the published outputs.

Each job reads its inputs with declared schemas, runs the checks that must pass
as explicit actions before anything is written, and overwrites its output
folders so a rerun after a stop gives the same result. Outputs default to a
folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt import config as C
from smolt import schemas
from smolt.operators import effort as E
from smolt.operators import quality as Q
from smolt.operators import releases as RL
from smolt.operators import reports as P
from smolt.plans.backfill import report_backfill_job
from smolt.plans.outputs import complete_tables, made_from, note_state, note_writing, write_report_table, year_folder
from smolt.plans.survey import SurveyRun
from smolt.sources.sinks import job_folder, write_csv_table, write_parquet_table
from smolt.sources.tables import load_report_exports, load_survey, read_csv, read_table, stored_schema

log = logging.getLogger(__name__)

__all__ = [
    "annual_index_job", "correction_impact_job", "export_report_job", "figure_series_job", "ingest_net_samples",
    "report_backfill_job", "report_tables_job",
]

MONTHLY_TABLES = (
    "CHNcustom_Trawl_Monthly_Means_CurrentYear",
    "CHNcustom_SEIN_Monthly_Means_CurrentYear",
    "RBT_Trawl_Monthly_Means_CurrentYear",
    "RBT_SEIN_Monthly_Means_CurrentYear",
)
ANNUAL_TABLES = (
    "CHNcustom_Trawl_Annual_Means",
    "CHNcustom_SEIN_Annual_Means",
    "RBT_Trawl_Annual_Means",
    "RBT_SEIN_Annual_Means",
)


def default_out_root(spark: SparkSession, root: str) -> str:
    """Output folder of a job over the tables in ``root``, below the shared folder."""
    return job_folder(spark, root)


def _out(spark: SparkSession, out_root: str | None, name: str, root: str = "") -> str:
    return (out_root or default_out_root(spark, root)).rstrip("/") + "/" + name


def write_report_tables(run: SurveyRun, folder: str) -> list[tuple[str, int]]:
    """Writes the ten report tables as headed CSV (nulls as NA)."""
    spark = run.t.samples.sparkSession
    counts = []
    for name, df in run.report_tables().items():
        write_report_table(df, folder, name)
        written = read_csv(spark, f"{folder}/{name}", schemas.REPORT_TABLES[name], null_value="NA")
        counts.append((name, written.count()))
    return counts


def report_tables_job(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """Raw survey tables to the ten report tables of ``cfg.report_year``; returns (table_name, rows).

    Measured steelhead rows without a fish count, which the length table can't hold, are written beside the report.
    """
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    folder = _out(spark, out_root, "report_tables", root)
    source = made_from(spark, root, cfg)
    run = SurveyRun(load_survey(spark, root), cfg)
    try:
        Q.require_empty(run.conservation_check(), "origin counts do not add up to their totals")
        note_writing(spark, folder, cfg.report_year)
        write_parquet_table(run.uncounted_steelhead(), f"{folder}/uncounted_steelhead_{cfg.report_year}")
        counts = write_report_tables(run, year_folder(folder, cfg.report_year))
        note_state(spark, folder, cfg.report_year, source, counts)
    finally:
        run.release()
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def annual_index_job(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """Raw tables and tag reads to the annual index table, written once per report year.

    Origin groups whose counts miss their totals are reported (logged and written
    beside the index) without stopping the job.
    """
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    run = SurveyRun(load_survey(spark, root), cfg)
    folder = _out(spark, out_root, "annual_index", root)
    path = f"{folder}/Annual_Index{cfg.report_year}"
    try:
        write_parquet_table(run.index_conservation_check(), f"{path}_conservation")
        n_miss = spark.read.parquet(f"{path}_conservation").count()
        if n_miss:
            log.warning("%d index origin groups do not add up to their totals", n_miss)
        write_csv_table(run.annual_index(), path, single_file=True)
    finally:
        run.release()
    return read_csv(spark, path, schemas.ANNUAL_INDEX, null_value="NA")


def export_report_job(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """The combined annual report from text exports of the survey tables (``<root>/<name>.csv``).

    Equals the report made from the typed tables that the exports hold.
    """
    tables = load_report_exports(spark, root)
    RL.require_text_columns(tables.releases.schema)
    run = SurveyRun(tables, cfg)
    path = _out(spark, out_root, f"export_report/report_{cfg.report_year}", root)
    try:
        write_parquet_table(run.combined_annual(), path)
    finally:
        run.release()
    return spark.read.parquet(path)


def correction_impact_job(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """What the late tag corrections change: every annual rate with the catch as recorded and as corrected.

    With a cutover before the first sample no catch is replaced, so the same plan
    gives the rates of the catch as recorded. Both runs share the samples' effort and
    the sums of the recorded catch; each takes its race groups and origins from its own catch.
    """
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    tables = load_survey(spark, root)
    corrected = SurveyRun(tables, cfg)
    recorded = SurveyRun(tables, replace(cfg, cutover=cfg.window_start - timedelta(days=1)))
    corrected.share_with(recorded)
    keys = ["FieldYear", "Location", "Species", "Origin"]
    rates = [
        run.combined_annual().select(*keys, F.col("AvgCPUE").alias(name))
        for run, name in ((recorded, "RecordedCPUE"), (corrected, "CorrectedCPUE"))
    ]
    path = _out(spark, out_root, f"correction_impact/report_{cfg.report_year}", root)
    try:
        write_parquet_table(rates[0].join(rates[1], keys, "full"), path)
    finally:
        recorded.release()
        corrected.release()
    return spark.read.parquet(path)


def read_report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The ten report tables of one year folder, read with their declared schemas."""
    return {
        name: read_csv(spark, f"{folder}/{name}", schema, null_value="NA")
        for name, schema in schemas.REPORT_TABLES.items()
    }


def figure_series(tables: dict[str, DataFrame], gate_log: DataFrame, cfg: C.SurveyConfig) -> dict[str, DataFrame]:
    """The seven figure series from the report tables and the gate log."""
    monthly = P.combine_reports(*(tables[n] for n in MONTHLY_TABLES), with_month=True)
    annual = P.combine_reports(*(tables[n] for n in ANNUAL_TABLES), with_month=False)
    return P.series_of(monthly, annual, gate_log, cfg)


def figure_series_job(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """Report tables and gate log to seven figure data series; returns (series, rows).

    Uses the report tables written for the year, producing them first if they are absent, incomplete, or made from
    other input files or settings.
    """
    tables_root = _out(spark, out_root, "report_tables", root)
    folder = year_folder(tables_root, cfg.report_year)
    if complete_tables(spark, tables_root, cfg.report_year, made_from(spark, root, cfg)) is None:
        report_tables_job(spark, root, out_root, cfg)
    tables = read_report_tables(spark, folder)
    monthly = {n: tables[n] for n in MONTHLY_TABLES}
    Q.require_empty(Q.field_year_check(monthly, cfg.report_year), "monthly report rows outside the report year")
    Q.require_empty(
        Q.origin_domain_check(*(tables[n] for n in MONTHLY_TABLES + ANNUAL_TABLES)), "origins without a label"
    )
    gate = read_table(spark, root, "gate_log")
    series_folder = _out(spark, out_root, f"figures/report_{cfg.report_year}", root)
    counts = []
    for name, df in figure_series(tables, gate, cfg).items():
        write_csv_table(df, f"{series_folder}/{name}", single_file=True)
        # Labels hold a line break, so a written row can span two lines of the file.
        written = spark.read.option("header", True).option("multiLine", True).csv(f"{series_folder}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "series string, rows bigint")


def ingest_net_samples(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """Raw sample files to a clean effort table plus a quarantine of rejected rows with their rule.

    Both tables are overwritten, so a rerun or restart leaves no duplicates.
    """
    samples = read_table(spark, root, "net_samples")
    stations = read_table(spark, root, "survey_stations")
    folder = _out(spark, out_root, "ingest", root)
    write_parquet_table(E.valid_samples(samples, stations, cfg), f"{folder}/effort")
    write_parquet_table(E.quarantine(samples, cfg), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/effort")
