"""Physical plans: filters reach the scan, no Python in the hot path, no unbounded pair products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smolt.plans import queries as q


@pytest.fixture(autouse=True)
def full_scan_details(spark):
    """Scan descriptions (pushed filters, read schema) printed in full."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


def test_sample_window_is_pushed_into_the_scan(spark, small):
    (scan,) = _scans(_plan(q.report_window_samples(spark, small)), "net_samples")
    assert "GreaterThanOrEqual(SampleDate,1999-08-01)" in scan
    assert "LessThanOrEqual(SampleDate,2024-07-31)" in scan


def test_catch_scan_reads_only_needed_columns(spark, small):
    scans = _scans(_plan(q.catch_table_totals(spark, small)), "fish_catch")
    assert scans and all("ReadSchema: struct<SampleID:bigint,Count:bigint>" in s for s in scans)


@pytest.mark.parametrize("name", [
    "clean_catch", "chinook_trawl_origin_counts", "chinook_trawl_annual_means", "chinook_seine_monthly_means",
    "steelhead_trawl_annual_means", "annual_index", "chinook_chipps_lengths", "catch_key_range",
    "reconcile_totals", "duplicate_tag_audit",
])
def test_no_python_and_no_cartesian_products(spark, small, name):
    plan = _plan(getattr(q, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, node


def _ancestors(plan: str, needle: str) -> list[str]:
    """Node names on the path from the line containing ``needle`` up to the root of a plan tree."""
    lines = plan.splitlines()
    i = next(k for k, line in enumerate(lines) if needle in line)

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    out, current = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < current:
            out.append(line.lstrip(" :+-").split(" ")[0])
            current = depth(line)
    return out


def test_catch_is_summed_before_it_meets_the_samples(spark, small):
    """Above the catch scan, an aggregate comes before any join."""
    from smolt import config as C
    from smolt.operators import catch as K
    from smolt.operators import effort as E
    from smolt.plans.survey import release_runs
    from smolt.sources.tables import load_survey

    release_runs()  # cached tables of earlier queries would stand in for the plan under test
    t = load_survey(spark, small)
    valid = E.valid_samples(t.samples, t.stations, C.DEFAULT)
    for summed in (K.cleaned_partials, K.spliced_code_counts):
        plan = summed(t.catch, t.corrected_tags, valid, C.DEFAULT.cutover)._jdf.queryExecution().optimizedPlan().toString()
        path = [n for n in _ancestors(plan, "Relation [CatchID") if n in ("Aggregate", "Join")]
        assert path[:2] == ["Aggregate", "Join"], path


@pytest.fixture
def shuffled_joins(spark):
    """Joins shuffle as they do on large tables, and small partitions stay apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rows_of_a_large_tow_are_spread(spark, small, shuffled_joins):
    """The tow with about a tenth of all catch is joined to its sample in several tasks."""
    rows = q.splice_corrections(spark, small)
    tow = rows.groupBy("SampleID").count().orderBy(F.desc("count")).first()
    shares = rows.filter(F.col("SampleID") == tow["SampleID"]).groupBy(F.spark_partition_id()).count().collect()
    assert tow["count"] > 0.05 * rows.count()
    assert len(shares) > 1 and max(r["count"] for r in shares) < 0.7 * tow["count"]


@pytest.mark.parametrize("name", ["chinook_trawl_sample_cpue", "chinook_seine_sample_cpue", "steelhead_trawl_sample_cpue"])
def test_no_row_of_the_grid_is_shuffled(spark, small, shuffled_joins, name):
    above = _ancestors(_plan(getattr(q, name)(spark, small)), "BroadcastNestedLoopJoin")
    assert above and not [n for n in above if "Exchange" in n or "Sort" in n]
