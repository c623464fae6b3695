"""History backfill: the ten report tables as if each year from 2000 on were the report year.

The report for year Y uses samples up to 31 July of Y, so it sees field years up
to Y. Per-sample origin counts do not depend on the window, so they are computed
once for the whole history; what changes with Y is the category domain (the
race groups and origins seen up to Y) and which field years are published.
The report year is therefore a column: every output is computed once for all
years, kept, and then written to a folder for each year, instead of rerunning the
pipeline for each. Each table but those of lengths is bounded by years x sites x
months x categories, whatever the number of samples.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt import config as C
from smolt.operators import lengths as L
from smolt.operators import origin as O
from smolt.operators import quality as Q
from smolt.operators import rates as R
from smolt.operators import releases as RL
from smolt.plans.outputs import complete_tables, made_from, note_state, note_writing, write_report_table, year_folder
from smolt.plans.survey import CHN_TRAWL_CATS, RBT_CATS, SurveyRun
from smolt.sources.sinks import job_folder
from smolt.sources.tables import load_survey, stored_schema

FIRST_REPORT_YEAR = 2000
# Years whose folders are written at a time; their tables are small, so one write leaves most cores idle.
YEARS_AT_A_TIME = 8


def report_years(spark: SparkSession, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("report_year"))


def _first_seen(counts: DataFrame, col: str) -> DataFrame:
    return counts.filter(F.col(col).isNotNull()).groupBy(col).agg(F.min("FieldYear").alias("_first"))


def yearly_domain(
    counts: DataFrame, effort: DataFrame, years: DataFrame, group_col: str | None
) -> DataFrame:
    """(report_year, [group], Origin): categories seen in field years up to each report year.

    ``Wild`` joins from the first field year in which some sample has no count row.
    """
    no_rows = effort.select("SampleID", "FieldYear").join(counts.select("SampleID"), "SampleID", "left_anti")
    wild = no_rows.agg(F.min("FieldYear").alias("_first")).filter(F.col("_first").isNotNull()).select(
        F.lit(C.WILD).alias("Origin"), "_first"
    )
    origins = _first_seen(counts, "Origin").unionByName(wild).groupBy("Origin").agg(F.min("_first").alias("_first"))
    per_year = years.crossJoin(F.broadcast(origins)).filter(F.col("_first") <= F.col("report_year")).drop("_first")
    if group_col is None:
        return per_year
    groups = years.crossJoin(F.broadcast(_first_seen(counts, group_col))).filter(
        F.col("_first") <= F.col("report_year")
    ).drop("_first")
    return groups.join(per_year, "report_year")


def yearly_monthly_means(
    effort: DataFrame, counts: DataFrame, cats, levels, years: DataFrame, group_col: str | None,
    first: int, last: int,
) -> DataFrame:
    """Zero-filled monthly means of every field year, once per report year that publishes it."""
    cats = list(cats)
    level_cols = sorted({c for lv in levels for c in lv})
    eff = effort.select("SampleID", "Volume", *level_cols)
    cnt = counts.select("SampleID", *cats, "Count")
    for c in cats:
        cnt = cnt.filter(F.col(c).isNotNull())
    sparse, top_counts = R.sparse_means(eff, cnt, cats, levels)
    domain = yearly_domain(counts, effort, years, group_col)
    grid = top_counts.withColumn(
        "report_year", F.explode(F.sequence(F.greatest(F.col("FieldYear"), F.lit(first)), F.lit(last)))
    ).join(F.broadcast(domain), "report_year")
    return R.fill_means(grid, sparse, list(levels[-1]) + cats)


def backfill_tables(run: SurveyRun, first: int) -> dict[str, DataFrame]:
    """The ten report tables for every report year from ``first`` to the run's report year."""
    last = run.cfg.report_year
    spark = run.t.samples.sparkSession
    years = report_years(spark, first, last)

    def pair(effort, counts, domain_group, levels, cats, loc_cols, organism):
        m = yearly_monthly_means(effort, counts, cats, levels, years, domain_group, first, last).withColumn(
            "OrganismCode", F.lit(organism)
        )
        monthly = m.filter(F.col("FieldYear") == F.col("report_year")).select(
            "report_year", "FieldYear", "MONTH", *loc_cols, "OrganismCode", *cats, "AvgCPUE"
        )
        annual = m.groupBy("report_year", "FieldYear", *loc_cols, "OrganismCode", *cats).agg(
            F.avg("AvgCPUE").alias("AvgCPUE")
        )
        return monthly, annual

    chn_t = pair(run.trawl, run.chn_trawl_counts, "CustomRaceGroup", R.TRAWL_LEVELS, CHN_TRAWL_CATS,
                 ["description"], C.CHINOOK)
    chn_s = pair(run.seine, run.chn_seine_counts, "CustomRaceGroup", R.SEINE_LEVELS, CHN_TRAWL_CATS,
                 ["RegionCode"], C.CHINOOK)
    rbt_t = pair(run.trawl, run.rbt_trawl_counts, None, R.TRAWL_LEVELS, RBT_CATS, ["description"], C.STEELHEAD)
    rbt_s = pair(run.seine, run.rbt_seine_counts, None, R.SEINE_LEVELS, RBT_CATS, ["RegionCode"], C.STEELHEAD)

    # Length tables cover the report year and the four before it.
    history = replace(run.cfg, length_years=last - first + run.cfg.length_years)
    span = run.cfg.length_years - 1

    def lengths(weights: DataFrame, columns) -> DataFrame:
        per_year = weights.withColumn(
            "report_year",
            F.explode(F.sequence(F.greatest(F.col("FieldYear"), F.lit(first)),
                                 F.least(F.col("FieldYear") + span, F.lit(last)))),
        )
        totals = weights.groupBy("FieldYear", "MarkCode").agg(F.sum("_w").alias("N"))
        expanded = per_year.filter(F.col("_w") > 0).withColumn(
            "_fish", F.explode(F.array_repeat(F.lit(1), F.col("_w").cast("int")))
        )
        return expanded.join(F.broadcast(totals), ["FieldYear", "MarkCode"]).select("report_year", *columns)

    chn_w = L.chinook_length_weights(run.length_freq, run.trawl, history)
    rbt_w = L.steelhead_length_weights(run.length_freq, run.trawl, history)
    return {
        "CHNcustom_Trawl_Monthly_Means_CurrentYear": chn_t[0],
        "CHNcustom_Trawl_Annual_Means": chn_t[1],
        "CHNcustom_SEIN_Monthly_Means_CurrentYear": chn_s[0],
        "CHNcustom_SEIN_Annual_Means": chn_s[1],
        "RBT_Trawl_Monthly_Means_CurrentYear": rbt_t[0],
        "RBT_Trawl_Annual_Means": rbt_t[1],
        "RBT_SEIN_Monthly_Means_CurrentYear": rbt_s[0],
        "RBT_SEIN_Annual_Means": rbt_s[1],
        "CHN_Chipps_FL": lengths(chn_w, L.CHINOOK_LENGTH_COLUMNS),
        "RBT_Chipps_FL": lengths(rbt_w, L.STEELHEAD_LENGTH_COLUMNS),
    }


def write_years(tables: dict[str, DataFrame], years: list[int], folder: str, source: str) -> dict[int, list[tuple[str, int]]]:
    """Replaces the folder of each year by the year's part of every table; returns (table, rows) per year.

    A year is noted as complete once all its tables are written.
    """
    spark = next(iter(tables.values())).sparkSession
    kept = {name: df.filter(F.col("report_year").isin(years)).persist(StorageLevel.MEMORY_AND_DISK) for name, df in tables.items()}
    try:
        rows = {name: {r[0]: r[1] for r in df.groupBy("report_year").count().collect()} for name, df in kept.items()}

        def write(year: int) -> list[tuple[str, int]]:
            note_writing(spark, folder, year)
            for name, df in kept.items():
                write_report_table(df.filter(F.col("report_year") == year).drop("report_year"), year_folder(folder, year), name)
            counts = [(name, rows[name].get(year, 0)) for name in kept]
            note_state(spark, folder, year, source, counts)
            return counts

        with ThreadPoolExecutor(YEARS_AT_A_TIME) as pool:
            return dict(zip(years, pool.map(write, years)))
    finally:
        for df in kept.values():
            df.unpersist()


def report_backfill_job(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT,
    first_year: int = FIRST_REPORT_YEAR,
) -> DataFrame:
    """Writes the ten report tables for every report year to ``report_backfill/report_<year>/<table>``.

    Years that an earlier run over the same input files wrote completely are skipped; other folders are
    replaced. If a year's origin counts fail the conservation check, it and the later years, whose
    reports hold them too, are not written and the job fails after the others. Returns (report_year,
    table_name, rows) for every year and table, 0 for empty tables.
    """
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    folder = (out_root or job_folder(spark, root)).rstrip("/") + "/report_backfill"
    source = made_from(spark, root, cfg)
    years = range(first_year, cfg.report_year + 1)
    done = {y: counts for y in years if (counts := complete_tables(spark, folder, y, source)) is not None}
    todo = [y for y in years if y not in done]
    halted: list[int] = []
    if todo:
        run = SurveyRun(load_survey(spark, root), cfg)
        try:
            failures = O.conservation_failures(
                run.chn_trawl_counts.unionByName(run.chn_seine_counts).withColumn("_g", F.lit(1)),
                ("_g", "SampleID", "FieldYear", "CustomRaceGroup"), "Total_CHN",
            )
            first_bad = failures.agg(F.min("FieldYear")).first()[0]
            if first_bad is not None:
                halted = [y for y in todo if y >= first_bad]
                todo = [y for y in todo if y < first_bad]
            if todo:
                done |= write_years(backfill_tables(run, min(todo)), todo, folder, source)
        finally:
            run.release()
    if halted:
        raise Q.CheckFailed(f"origin counts do not add up to their totals; report years not written: {halted}")
    rows = [(year, name, n) for year, counts in sorted(done.items()) for name, n in counts]
    return spark.createDataFrame(rows, "report_year int, table_name string, rows bigint")
