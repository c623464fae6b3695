"""Tables that a run keeps lie by sample, so that later steps don't shuffle them again, and runs can share them."""

from dataclasses import replace

from pyspark.sql import functions as F

from smolt.plans import jobs
from smolt.plans.survey import SurveyRun
from smolt.sources.tables import load_survey


def test_rows_of_a_sample_stay_together(spark, small):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    run = SurveyRun(load_survey(spark, small))
    try:
        for table in (run.clean_partials, run.clean):
            places = table.groupBy("SampleID", F.spark_partition_id().alias("part")).count()
            assert places.groupBy("SampleID").count().agg(F.max("count")).first()[0] == 1
            assert places.select("part").distinct().count() > 1
    finally:
        run.release()
    assert spark.conf.get("spark.sql.adaptive.enabled") == before


def test_catch_is_read_once_for_rates_as_recorded_and_as_corrected(spark, small, scratch, monkeypatch):
    tables, read = load_survey(spark, small), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    catch = tables.catch.mapInArrow(counted, tables.catch.schema)
    monkeypatch.setattr(jobs, "load_survey", lambda *_: replace(tables, catch=catch))
    assert jobs.correction_impact_job(spark, small, out_root=f"{scratch}/read_once").count()
    assert read.value == tables.catch.count()
