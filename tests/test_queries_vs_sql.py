"""Each query against its DuckDB statement, as multisets of rows, on the small and the odd tables.

The odd tables carry nulls, repeated rows and repeated keys. The DuckDB
statements are written in the literal dense form, so agreement also checks the
shuffle-saving rewrites of the Spark plans.
"""

from __future__ import annotations

import pytest
from frames import duckdb_over, duckdb_rows, mismatches, spark_rows

from smolt.plans import duckdb_sql as D
from smolt.plans import jobs
from smolt.plans import queries as q

CASES = {
    "release_registry": (q.release_registry, D.RELEASE_REGISTRY_SQL),
    "splice_corrections": (q.splice_corrections, D.SPLICE_CORRECTIONS_SQL),
    "clean_catch": (q.clean_catch, D.CLEAN_CATCH_SQL),
    "length_frequency": (q.length_frequency, D.LENGTH_FREQUENCY_SQL),
    "catch_with_tag_reads": (q.catch_with_tag_reads, D.CATCH_WITH_TAG_READS_SQL),
    "clean_catch_index": (q.clean_catch_index, D.CLEAN_CATCH_INDEX_SQL),
    "chinook_trawl_expansion": (q.chinook_trawl_expansion, D.CHINOOK_TRAWL_EXPANSION_SQL),
    "tag_catch_detail": (q.tag_catch_detail, D.TAG_CATCH_DETAIL_SQL),
    "report_window_samples": (q.report_window_samples, D.REPORT_WINDOW_SAMPLES_SQL),
    "catch_key_range": (q.catch_key_range, D.CATCH_KEY_RANGE_SQL),
    "valid_samples": (q.valid_samples, D.VALID_SAMPLES_SQL),
    "trawl_effort": (q.trawl_effort, D.TRAWL_EFFORT_SQL),
    "seine_effort": (q.seine_effort, D.SEINE_EFFORT_SQL),
    "volume_outliers": (q.volume_outliers, D.VOLUME_OUTLIERS_SQL),
    "outlier_count": (q.outlier_count, D.OUTLIER_COUNT_SQL),
    "catch_table_totals": (q.catch_table_totals, D.CATCH_TABLE_TOTALS_SQL),
    "effort_summary": (q.effort_summary, D.EFFORT_SUMMARY_SQL),
    "chinook_chipps_lengths": (q.chinook_chipps_lengths, D.CHINOOK_CHIPPS_LENGTHS_SQL),
    "steelhead_chipps_lengths": (q.steelhead_chipps_lengths, D.STEELHEAD_CHIPPS_LENGTHS_SQL),
    "length_distribution": (q.length_distribution, D.LENGTH_DISTRIBUTION_SQL),
    "length_median": (q.length_median, D.LENGTH_MEDIAN_SQL),
    "annual_index": (q.annual_index, D.ANNUAL_INDEX_SQL),
    "combined_monthly_report": (q.combined_monthly_report, D.COMBINED_MONTHLY_REPORT_SQL),
    "combined_annual_report": (q.combined_annual_report, D.COMBINED_ANNUAL_REPORT_SQL),
    "monthly_series_by_area": (q.monthly_series_by_area, D.MONTHLY_SERIES_BY_AREA_SQL),
    "annual_series_by_area": (q.annual_series_by_area, D.ANNUAL_SERIES_BY_AREA_SQL),
    "chinook_trawl_monthly_means": (q.chinook_trawl_monthly_means, D.CHINOOK_TRAWL_MONTHLY_MEANS_SQL),
    "chinook_trawl_annual_means": (q.chinook_trawl_annual_means, D.CHINOOK_TRAWL_ANNUAL_MEANS_SQL),
    "chinook_trawl_monthly_means_all_years": (
        q.chinook_trawl_monthly_means_all_years, D.CHINOOK_TRAWL_MONTHLY_MEANS_ALL_YEARS_SQL),
    "chinook_seine_monthly_means": (q.chinook_seine_monthly_means, D.CHINOOK_SEINE_MONTHLY_MEANS_SQL),
    "chinook_seine_annual_means": (q.chinook_seine_annual_means, D.CHINOOK_SEINE_ANNUAL_MEANS_SQL),
    "steelhead_trawl_monthly_means": (q.steelhead_trawl_monthly_means, D.STEELHEAD_TRAWL_MONTHLY_MEANS_SQL),
    "steelhead_trawl_annual_means": (q.steelhead_trawl_annual_means, D.STEELHEAD_TRAWL_ANNUAL_MEANS_SQL),
    "steelhead_seine_monthly_means": (q.steelhead_seine_monthly_means, D.STEELHEAD_SEINE_MONTHLY_MEANS_SQL),
    "steelhead_seine_annual_means": (q.steelhead_seine_annual_means, D.STEELHEAD_SEINE_ANNUAL_MEANS_SQL),
    "steelhead_trawl_monthly_means_all_years": (
        q.steelhead_trawl_monthly_means_all_years, D.STEELHEAD_TRAWL_MONTHLY_MEANS_ALL_YEARS_SQL),
    "chinook_trawl_origin_counts": (q.chinook_trawl_origin_counts, D.CHINOOK_TRAWL_ORIGIN_COUNTS_SQL),
    "chinook_seine_origin_counts": (q.chinook_seine_origin_counts, D.CHINOOK_SEINE_ORIGIN_COUNTS_SQL),
    "steelhead_trawl_origin_counts": (q.steelhead_trawl_origin_counts, D.STEELHEAD_TRAWL_ORIGIN_COUNTS_SQL),
    "steelhead_seine_origin_counts": (q.steelhead_seine_origin_counts, D.STEELHEAD_SEINE_ORIGIN_COUNTS_SQL),
    "chinook_trawl_sample_cpue": (q.chinook_trawl_sample_cpue, D.CHINOOK_TRAWL_SAMPLE_CPUE_SQL),
    "steelhead_trawl_sample_cpue": (q.steelhead_trawl_sample_cpue, D.STEELHEAD_TRAWL_SAMPLE_CPUE_SQL),
    "chinook_seine_sample_cpue": (q.chinook_seine_sample_cpue, D.CHINOOK_SEINE_SAMPLE_CPUE_SQL),
    "index_origin_counts": (q.index_origin_counts, D.INDEX_ORIGIN_COUNTS_SQL),
    "text_column_check": (q.text_column_check, D.TEXT_COLUMN_CHECK_SQL),
    "reconcile_totals": (q.reconcile_totals, D.RECONCILE_TOTALS_SQL),
    "code_value_counts": (q.code_value_counts, D.CODE_VALUE_COUNTS_SQL),
    "release_code_distinct_values": (q.release_code_distinct_values, D.RELEASE_CODE_DISTINCT_VALUES_SQL),
    "release_code_preview": (q.release_code_preview, D.RELEASE_CODE_PREVIEW_SQL),
    "adult_tag_race_check": (q.adult_tag_race_check, D.ADULT_TAG_RACE_CHECK_SQL),
    "duplicate_tag_audit": (q.duplicate_tag_audit, D.DUPLICATE_TAG_AUDIT_SQL),
    "conservation_check": (q.conservation_check, D.CONSERVATION_CHECK_SQL),
    "field_year_check": (q.field_year_check, D.FIELD_YEAR_CHECK_SQL),
    "origin_domain_check": (q.origin_domain_check, D.ORIGIN_DOMAIN_CHECK_SQL),
    "orphan_catch_rows": (q.orphan_catch_rows, D.ORPHAN_CATCH_ROWS_SQL),
    "gate_status_counts": (q.gate_status_counts, D.GATE_STATUS_COUNTS_SQL),
    "gate_closure_percent": (q.gate_closure_percent, D.GATE_CLOSURE_PERCENT_SQL),
    "index_conservation_check": (q.index_conservation_check, D.INDEX_CONSERVATION_CHECK_SQL),
    "sample_quarantine": (q.sample_quarantine, D.SAMPLE_QUARANTINE_SQL),
    "seine_outliers": (q.seine_outliers, D.SEINE_OUTLIERS_SQL),
    "sorted_length_frequency": (q.sorted_length_frequency, D.SORTED_LENGTH_FREQUENCY_SQL),
    "hatchery_recoveries": (q.hatchery_recoveries, D.HATCHERY_RECOVERIES_SQL),
    "passage_timing": (q.passage_timing, D.PASSAGE_TIMING_SQL),
    "delta_transit": (q.delta_transit, D.DELTA_TRANSIT_SQL),
    "gate_passage": (q.gate_passage, D.GATE_PASSAGE_SQL),
    "length_race_accuracy": (q.length_race_accuracy, D.LENGTH_RACE_ACCURACY_SQL),
    "annual_rate_precision": (q.annual_rate_precision, D.ANNUAL_RATE_PRECISION_SQL),
    "correction_impact_job": (jobs.correction_impact_job, D.CORRECTION_IMPACT_SQL),
}

# The odd tables exercise the row-level rules; the averaging queries are covered on the small tables.
ODD_CASES = (
    "release_registry", "splice_corrections", "clean_catch", "length_frequency", "catch_with_tag_reads",
    "clean_catch_index", "chinook_trawl_expansion", "valid_samples", "trawl_effort", "seine_effort",
    "volume_outliers", "catch_table_totals", "chinook_trawl_origin_counts", "steelhead_trawl_origin_counts",
    "index_origin_counts", "chinook_trawl_sample_cpue", "chinook_seine_monthly_means", "annual_index",
    "steelhead_chipps_lengths", "reconcile_totals", "code_value_counts", "duplicate_tag_audit",
    "conservation_check", "index_conservation_check", "sample_quarantine", "seine_outliers", "gate_status_counts", "gate_closure_percent", "orphan_catch_rows",
    "sorted_length_frequency", "hatchery_recoveries", "passage_timing", "delta_transit", "length_race_accuracy", "gate_passage",
    "correction_impact_job", "annual_rate_precision",
)


def _check(spark, folder, name):
    query, sql = CASES[name]
    problems = mismatches(spark_rows(query(spark, folder)), duckdb_rows(duckdb_over(folder), sql), rel=1e-9)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd, name):
    _check(spark, odd, name)


def test_report_job_rows(spark, small, scratch):
    out = jobs.report_tables_job(spark, small, out_root=f"{scratch}/report_job")
    expected = duckdb_rows(duckdb_over(small), D.REPORT_TABLE_ROWS_SQL)
    assert not mismatches(spark_rows(out), expected)


def test_index_job_rows(spark, small, scratch):
    out = jobs.annual_index_job(spark, small, out_root=f"{scratch}/index_job")
    expected = duckdb_rows(duckdb_over(small), D.ANNUAL_INDEX_SQL)
    assert not mismatches(spark_rows(out), expected, rel=1e-9)
