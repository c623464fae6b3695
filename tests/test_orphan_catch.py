"""Catch rows without a net sample, with made-up ids: one id holds most rows, one is missing."""

import pytest
from pyspark.sql import functions as F

from smolt.operators import catch as K


@pytest.mark.parametrize("most", [10, 1000])
def test_rows_of_one_id_are_found_without_a_task_for_it(spark, monkeypatch, most):
    """The large id has no sample; by broadcast or by shuffle, no task holds all its rows."""
    monkeypatch.setattr(K, "MAX_BROADCAST_ORPHANS", most)
    rows = spark.range(0, 4000, numPartitions=4)
    catch = rows.select(F.col("id").alias("CatchID"), F.expr("case when id = 7 then null when id % 10 = 0 then id else 5 end").alias("SampleID"))
    samples = rows.where("id % 20 = 0").select(F.col("id").alias("SampleID"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        found = K.orphan_catch_rows(catch, samples).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = [i for i in range(4000) if i == 7 or i % 10 or i % 20]
    assert sorted(r.CatchID for r in found) == expected
    of_task = [r.task for r in found if r.SampleID == 5]
    assert max(of_task.count(t) for t in set(of_task)) < 0.7 * len(of_task)
