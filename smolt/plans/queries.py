"""Named queries: each takes a Spark session and the folder holding the survey tables.

Every function reads the inputs with their declared schemas and returns a
DataFrame (no action is run). Settings default to ``smolt.config.DEFAULT``
(report year 2024); pass ``cfg`` to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import all_present_sum
from smolt.operators import catch as K
from smolt.operators import effort as E
from smolt.operators import lengths as L
from smolt.operators import quality as Q
from smolt.operators import releases as RL
from smolt.operators import reports as P
from smolt.operators.compare import compare_averaging as _compare_averaging
from smolt.plans.survey import SurveyRun, shared_run
from smolt.sources.tables import load_survey, stored_schema


def run_for(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> SurveyRun:
    return shared_run(spark, root, cfg)


# ---- releases -----------------------------------------------------------------
def text_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the release code and mark columns are stored as text."""
    rows = RL.text_column_check(stored_schema(spark, root, "hatchery_releases"))
    return spark.createDataFrame(rows, "column_name string, is_text boolean")


def release_registry(spark: SparkSession, root: str) -> DataFrame:
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    return run_for(spark, root).registry


def release_code_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return RL.release_code_distinct_values(run_for(spark, root).t.releases)


def release_code_preview(spark: SparkSession, root: str) -> DataFrame:
    return RL.release_code_preview(run_for(spark, root).t.releases)


# ---- effort -------------------------------------------------------------------
def report_window_samples(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).window_samples


def valid_samples(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).valid


def trawl_effort(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).trawl


def seine_effort(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).seine


def seine_outliers(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Valid seine hauls rejected by the seine rules, with the first rule each failed."""
    return E.seine_outliers(run_for(spark, root, cfg).valid)


def volume_outliers(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return E.volume_outliers(run_for(spark, root, cfg).valid)


def outlier_count(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return E.outlier_count(run_for(spark, root, cfg).valid)


def effort_summary(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    r = run_for(spark, root, cfg)
    return E.effort_summary(r.trawl, r.seine)


# ---- catch --------------------------------------------------------------------
def catch_key_range(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    r = run_for(spark, root, cfg)
    return K.catch_key_range(r.t.catch, r.window_samples)


def catch_table_totals(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    r = run_for(spark, root, cfg)
    rows = K.catch_key_range(r.t.catch, r.window_samples)
    return rows.agg(
        F.count(F.lit(1)).alias("catch_rows"), all_present_sum("Count").alias("fish")
    ).select(
        r.window_samples.select(F.min("SampleID")).scalar().alias("min_sample_id"),
        r.window_samples.select(F.max("SampleID")).scalar().alias("max_sample_id"),
        "catch_rows",
        "fish",
    )


def orphan_catch_rows(spark: SparkSession, root: str) -> DataFrame:
    r = run_for(spark, root)
    return K.orphan_catch_rows(r.t.catch, r.t.samples)


def splice_corrections(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).spliced


def clean_catch(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).clean


def length_frequency(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).length_freq


def sorted_length_frequency(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """The length-frequency table in its sort order, each row with its position; runs the sort at once."""
    return run_for(spark, root, cfg).sorted_length_freq()


def catch_with_tag_reads(spark: SparkSession, root: str) -> DataFrame:
    return run_for(spark, root).tag_read_catch


def clean_catch_index(spark: SparkSession, root: str) -> DataFrame:
    return run_for(spark, root).clean_index


# ---- origin ---------------------------------------------------------------------
def chinook_trawl_expansion(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chn_trawl_expansion


def tag_catch_detail(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).tag_catch_detail()


def chinook_trawl_origin_counts(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chn_trawl_counts


def chinook_seine_origin_counts(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chn_seine_counts


def steelhead_trawl_origin_counts(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).rbt_trawl_counts


def steelhead_seine_origin_counts(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).rbt_seine_counts


def index_origin_counts(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).index_counts


def index_origin_counts_steelhead(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Marked and wild steelhead per trawl sample under the index profile."""
    return run_for(spark, root, cfg).index_rbt_counts


def conservation_check(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).conservation_check()


# ---- CPUE ---------------------------------------------------------------------------
def chinook_trawl_sample_cpue(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chinook_trawl_sample_cpue()


def chinook_seine_sample_cpue(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chinook_seine_sample_cpue()


def steelhead_trawl_sample_cpue(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).steelhead_trawl_sample_cpue()


def chinook_trawl_monthly_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chinook_trawl_monthly(cfg.report_year)


def chinook_trawl_monthly_means_all_years(
    spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    return run_for(spark, root, cfg).chinook_trawl_monthly(None)


def chinook_trawl_annual_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chinook_trawl_annual()


def chinook_seine_monthly_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chinook_seine_monthly(cfg.report_year)


def chinook_seine_annual_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chinook_seine_annual()


def steelhead_trawl_monthly_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).steelhead_trawl_monthly(cfg.report_year)


def steelhead_trawl_monthly_means_all_years(
    spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    return run_for(spark, root, cfg).steelhead_trawl_monthly(None)


def steelhead_trawl_annual_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).steelhead_trawl_annual()


def steelhead_seine_monthly_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).steelhead_seine_monthly(cfg.report_year)


def steelhead_seine_annual_means(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).steelhead_seine_annual()


def annual_index(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    return run_for(spark, root, cfg).annual_index()


def compare_averaging(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    r = run_for(spark, root, cfg)
    return _compare_averaging(r.seine, r.chn_seine_counts, r.chn_seine_domain)


# ---- run timing and recoveries ---------------------------------------------------------
def passage_timing(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Dates by which 10, 50 and 90 percent of a field year's catch rate had passed each trawl site."""
    return run_for(spark, root, cfg).passage_timing()


def gate_passage(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Mean daily catch rates with the channel gate open and closed, per location, species and calendar month."""
    return run_for(spark, root, cfg).gate_passage()


def hatchery_recoveries(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Marked fish released under every tag code, and what was caught of them again."""
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    return run_for(spark, root, cfg).release_recoveries()


def delta_transit(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Days that the fish of each tag code took from the entrance trawls to the exit trawl."""
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    return run_for(spark, root, cfg).delta_transit()


def length_race_accuracy(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """How often the race read from a Chinook's length is that of its release."""
    RL.require_text_columns(stored_schema(spark, root, "hatchery_releases"))
    return run_for(spark, root, cfg).length_race_accuracy()


# ---- lengths --------------------------------------------------------------------------
def chinook_chipps_lengths(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).chinook_lengths()


def steelhead_chipps_lengths(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).steelhead_lengths()


def length_distribution(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return L.length_distribution(run_for(spark, root, cfg).chinook_length_weights, cfg.length_bin_width)


def length_median(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return L.length_median(run_for(spark, root, cfg).chinook_length_weights)


def fork_length_quantiles_approx(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return L.length_quantiles(run_for(spark, root, cfg).chinook_length_weights)


# ---- combined tables and figures ----------------------------------------------------------
def combined_monthly_report(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).combined_monthly()


def combined_annual_report(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).combined_annual()


def monthly_series_by_area(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return P.monthly_series(run_for(spark, root, cfg).combined_monthly(), cfg)


def annual_series_by_area(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return P.annual_series(run_for(spark, root, cfg).combined_annual(), cfg)


def gate_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.gate_status_counts(run_for(spark, root).t.gate_log)


def gate_closure_percent(spark: SparkSession, root: str) -> DataFrame:
    return P.gate_closure_percent(P.gate_status_counts(run_for(spark, root).t.gate_log))


def figure_display_order(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Every point of the report's figures, numbered in the order in which the figures show it."""
    r = run_for(spark, root, cfg)
    return P.display_order(P.series_of(r.combined_monthly(), r.combined_annual(), r.t.gate_log, cfg))


def uncounted_steelhead(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Measured steelhead rows that the length table lacks because their fish count is missing."""
    return run_for(spark, root, cfg).uncounted_steelhead()


def annual_rate_precision(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Every annual catch rate of the report with its standard error, to tell a change between years from sampling noise."""
    return run_for(spark, root, cfg).annual_precision()


# ---- checks --------------------------------------------------------------------------------
def reconcile_totals(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    r = run_for(spark, root, cfg)
    return Q.reconcile_totals(r.t.catch, r.t.corrected_tags, r.valid, cfg.cutover, cfg.reconcile_tolerance)


def code_value_counts(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return Q.code_value_counts(run_for(spark, root, cfg).spliced_code_counts)


def adult_tag_race_check(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return Q.forbidden_value_check(run_for(spark, root, cfg).spliced_code_counts, "RaceByTag", C.ADULT)


def duplicate_tag_audit(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    r = run_for(spark, root, cfg)
    return Q.duplicate_tag_audit(r.t.releases, r.clean)


def index_conservation_check(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Index origin groups (sample, race) whose origin counts do not add up to their total."""
    return run_for(spark, root, cfg).index_conservation_check()


def sample_quarantine(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    """Sample rows left out of the valid samples, each with the first rule it failed."""
    r = run_for(spark, root, cfg)
    return E.quarantine(r.t.samples, cfg)


def field_year_check(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    return run_for(spark, root, cfg).field_year_check()


def origin_domain_check(spark: SparkSession, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> DataFrame:
    r = run_for(spark, root, cfg)
    return Q.origin_domain_check(r.combined_monthly(), r.combined_annual())
