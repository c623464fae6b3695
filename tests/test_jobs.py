"""Whole jobs: outputs, reruns, restarts and the checks that stop them."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from frames import mismatches, spark_rows
from pyspark.sql import functions as F

from smolt import config as C
from smolt.operators.quality import CheckFailed
from smolt.plans import jobs
from smolt.plans import queries as q
from smolt.streaming import catch_stream as S


TABLES = ("fish_catch", "net_samples", "survey_stations", "corrected_tags", "tag_reads", "hatchery_releases", "gate_log")


def _counts(df):
    return {tuple(r[:-1]): r[-1] for r in df.collect()}


def test_report_job_rerun_overwrites(spark, small, scratch):
    out = f"{scratch}/rerun"
    first = _counts(jobs.report_tables_job(spark, small, out_root=out))
    second = _counts(jobs.report_tables_job(spark, small, out_root=out))
    assert first == second and len(first) == 10
    folder = f"{out}/report_tables/report_2024"
    assert sorted(os.listdir(folder)) == sorted(first_key[0] for first_key in first)


def test_report_job_halts_before_writing_when_origins_do_not_add_up(spark, odd, scratch):
    out = f"{scratch}/halt"
    assert q.conservation_check(spark, odd).count() > 0
    with pytest.raises(CheckFailed):
        jobs.report_tables_job(spark, odd, out_root=out)
    assert not os.path.exists(f"{out}/report_tables")


def test_release_codes_must_be_text(spark, small, scratch):
    folder = f"{scratch}/numeric_marks"
    os.makedirs(folder)
    for path in glob.glob(f"{small}/*.parquet"):
        if not path.endswith("hatchery_releases.parquet"):
            os.symlink(path, f"{folder}/{os.path.basename(path)}")
    releases = spark.read.parquet(f"{small}/hatchery_releases.parquet")
    releases.withColumn("cwt_1st_mark", F.col("cwt_1st_mark").try_cast("int")).write.parquet(
        f"{folder}/hatchery_releases.parquet")
    checks = {r.column_name: r.is_text for r in q.text_column_check(spark, folder).collect()}
    assert checks["cwt_1st_mark"] is False and checks["tag_code_or_release_id"] is True
    with pytest.raises(TypeError):
        q.release_registry(spark, folder)
    with pytest.raises(TypeError):
        jobs.annual_index_job(spark, folder, out_root=f"{scratch}/numeric_marks_out")


def test_ingest_rerun_and_quarantine(spark, small, scratch):
    out = f"{scratch}/ingest"
    first = jobs.ingest_net_samples(spark, small, out_root=out).count()
    again = jobs.ingest_net_samples(spark, small, out_root=out)
    assert again.count() == first == again.select("SampleID").distinct().count()
    quarantine = spark.read.parquet(f"{out}/ingest/quarantine")
    reasons = {r[0] for r in quarantine.select("failed_rule").distinct().collect()}
    assert reasons <= {"outside window", "bad time", "outside daylight", "method", "gear condition", "debris"}
    kept_ids = again.select("SampleID")
    assert quarantine.join(kept_ids, "SampleID", "left_semi").count() == 0
    raw = spark.read.parquet(f"{small}/net_samples.parquet")
    assert raw.join(kept_ids, "SampleID", "left_anti").count() == quarantine.count()


def _land(df, staging: str, landing: str, name: str) -> None:
    """Writes ``df`` as one parquet file named ``name`` in the landing folder."""
    df.coalesce(1).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    (part,) = glob.glob(f"{staging}/part-*.parquet")
    shutil.copyfile(part, f"{landing}/{name}")


def test_catch_stream_survives_a_restart(spark, small, scratch):
    """Two catch files arrive one at a time, with a stop in between; the result equals the batch table."""
    landing = f"{scratch}/landing"
    state = f"{scratch}/stream_state"
    catch = spark.read.parquet(f"{small}/fish_catch.parquet")
    first, second = catch.randomSplit([0.5, 0.5], seed=3)
    _land(first, f"{scratch}/staging1", landing, "catch-1.parquet")
    S.run_catch_stream(spark, small, S.catch_stream(spark, landing, file_name="*.parquet"), state)
    _land(second, f"{scratch}/staging2", landing, "catch-2.parquet")
    path = S.run_catch_stream(spark, small, S.catch_stream(spark, landing, file_name="*.parquet"), state)
    # A restart with nothing new changes nothing.
    assert S.run_catch_stream(spark, small, S.catch_stream(spark, landing, file_name="*.parquet"), state) == path
    streamed = spark.read.parquet(path)
    batch = q.clean_catch(spark, small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_rows_of_a_batch_are_summed_once(spark, small, scratch):
    """What a batch changed is read from its stored result, not made from the catch files again."""
    files = []
    S.run_catch_stream(spark, small, S.catch_stream(spark, small), f"{scratch}/summed_once",
                       on_batch=lambda table, changed: files.extend(changed.inputFiles()))
    assert files and all("/summed_once/changed/" in file for file in files)


def test_backfill_years_equal_single_year_reports(spark, small, scratch):
    """Values of an early year, in a folder with the ten tables of that year alone; a second run skips what is complete."""
    out, cfg = f"{scratch}/backfill", C.DEFAULT.for_year(2008)
    rows = _counts(jobs.report_backfill_job(spark, small, out_root=out, cfg=cfg, first_year=2006))
    folder = f"{out}/report_backfill/report_2007"
    single = _counts(jobs.report_tables_job(spark, small, out_root=f"{scratch}/single", cfg=C.DEFAULT.for_year(2007)))
    assert {name: n for (y, name), n in rows.items() if y == 2007} == {name: n for (name,), n in single.items()}
    expected = jobs.read_report_tables(spark, f"{scratch}/single/report_tables/report_2007")
    for name, table in jobs.read_report_tables(spark, folder).items():
        assert not mismatches(spark_rows(table), spark_rows(expected[name])), name
    assert sorted(os.listdir(folder)) == sorted(expected) and len(rows) == 30
    written = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{out}/report_backfill/*/*/part-*")}
    assert _counts(jobs.report_backfill_job(spark, small, out_root=out, cfg=cfg, first_year=2006)) == rows
    assert written == {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{out}/report_backfill/*/*/part-*")}


def test_catch_stream_reads_a_folder_of_part_files(spark, small, scratch):
    """A table stored as many files streams in whole, as a single file does."""
    folder = f"{scratch}/parts/tables"
    os.makedirs(folder)
    for path in glob.glob(f"{small}/*.parquet"):
        if not path.endswith("fish_catch.parquet"):
            os.symlink(path, f"{folder}/{os.path.basename(path)}")
    spark.read.parquet(f"{small}/fish_catch.parquet").repartition(3).write.parquet(f"{folder}/fish_catch.parquet")
    batch = q.clean_catch(spark, small)
    for root, out in ((folder, f"{scratch}/parts/out"), (small, f"{scratch}/parts/single")):
        streamed = S.ingest_catch_stream(spark, root, out_root=out)
        assert streamed.count() == batch.count() > 0 and streamed.exceptAll(batch).count() == 0


def test_stream_state_belongs_to_its_files(spark, small, scratch):
    """Added catch files are read on; a changed catch file, sample table or correction table starts the stream anew."""
    folder, out = f"{scratch}/changing", f"{scratch}/changing_out"
    tables = {name: spark.read.parquet(f"{small}/{name}.parquet") for name in TABLES}
    catch, later = tables.pop("fish_catch").randomSplit([0.7, 0.3], seed=5)

    def put(name, df, mode="overwrite"):
        df.coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")

    def result():
        streamed, batch = S.ingest_catch_stream(spark, folder, out_root=out), q.clean_catch(spark, folder)
        assert streamed.count() == batch.count() > 0 and streamed.exceptAll(batch).count() == 0
        means = S.catch_stream_annual_means(spark, folder, out_root=out)
        assert not mismatches(spark_rows(means), spark_rows(q.steelhead_trawl_annual_means(spark, folder)))
        return sorted(os.path.basename(path) for path in glob.glob(f"{out}/catch_stream/run=*"))

    put("fish_catch", catch)
    for name, df in tables.items():
        put(name, df)
    assert result() == ["run=0"]
    put("fish_catch", later, "append")
    assert result() == ["run=0"]
    put("fish_catch", later)
    assert result() == ["run=0", "run=1"]
    put("net_samples", tables["net_samples"].filter("SampleDate < '2015-01-01'"))
    put("corrected_tags", tables["corrected_tags"].limit(50))
    assert result() == ["run=0", "run=1", "run=2"]


def test_figures_follow_their_own_inputs(spark, small, scratch):
    """Two folders with the same last name, then a change of the second one's catch."""
    counts = []
    for name in ("a", "b"):
        folder = f"{scratch}/{name}/tables"
        os.makedirs(folder)
        for path in glob.glob(f"{small}/*.parquet"):
            if name == "a" or not path.endswith("net_samples.parquet"):
                os.symlink(path, f"{folder}/{os.path.basename(path)}")
    early = spark.read.parquet(f"{small}/net_samples.parquet").filter("SampleDate < '2014-01-01'")
    early.write.parquet(f"{scratch}/b/tables/net_samples.parquet")
    for name in ("a", "b"):
        counts.append({r.series: r.rows for r in jobs.figure_series_job(spark, f"{scratch}/{name}/tables").collect()})
    assert counts[0]["monthly_Delta"] > 0 and counts[1]["monthly_Delta"] == 0
    spark.read.parquet(f"{small}/net_samples.parquet").write.mode("overwrite").parquet(f"{scratch}/b/tables/net_samples.parquet")
    again = {r.series: r.rows for r in jobs.figure_series_job(spark, f"{scratch}/b/tables").collect()}
    assert again == counts[0]


def test_figure_points_are_numbered_in_order(spark, small):
    rows = q.figure_display_order(spark, small).orderBy("series", "Position").collect()
    series = {}
    for r in rows:
        series.setdefault(r.series, []).append(r)
    assert len(series) == 7
    for own in series.values():
        assert [r.Position for r in own] == list(range(1, len(own) + 1))
    assert [r.Period for r in series["gate_closure"]] == list(C.FIELD_YEAR_MONTHS)
    with pytest.raises(ValueError, match="unknown areas"):
        from smolt.operators.reports import monthly_series
        monthly_series(q.combined_monthly_report(spark, small), C.DEFAULT, areas=("Nowhere",))
