"""What becomes of hatchery releases: marked fish of each tag code caught again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import parse_release_date
from smolt.operators.releases import release_registry


def recovered_fish(clean: DataFrame) -> DataFrame:
    """(SampleID, TagCode, fish): marked Chinook of each tag code caught in a sample, of the cleaned catch."""
    caught = clean.filter(
        (F.col("OrganismCode") == C.CHINOOK) & (F.col("MarkCode") == "Marked") & F.col("TagCode").isNotNull()
        & (F.col("SumOfCatchCount") > 0)
    )
    return caught.groupBy("SampleID", "TagCode").agg(F.sum("SumOfCatchCount").alias("fish"))


def release_recoveries(releases: DataFrame, clean: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per tag code released, caught again or not: marked fish released, fish recovered, dates and rate.

    Copies of a release row count once. Catch is summed per tag code before it
    meets the releases, so a very common code is one row in that join.
    """
    released = release_registry(releases.distinct()).groupBy("TagCode").agg(
        F.sum("MarkedCount").alias("released_marked"),
        F.min(parse_release_date("first_release_date")).alias("release_date"),
    )
    caught = recovered_fish(clean).join(valid.select("SampleID", "SampleDate"), "SampleID").groupBy("TagCode").agg(
        F.sum("fish").alias("recovered"),
        F.min("SampleDate").alias("first_recovery"), F.max("SampleDate").alias("last_recovery"),
    )
    recovered = F.coalesce(F.col("recovered"), F.lit(0).cast("long"))
    return released.join(caught, "TagCode", "left").select(
        "TagCode", "released_marked", "release_date", recovered.alias("recovered"), "first_recovery", "last_recovery",
        F.datediff("first_recovery", "release_date").alias("days_to_first"),
        F.when(F.col("released_marked") != 0, recovered / F.col("released_marked")).alias("recovery_rate"),
    )


def length_race_accuracy(releases: DataFrame, clean: DataFrame) -> DataFrame:
    """Races read from the length of tagged Chinook, per run that their release names.

    Codes whose releases name no run or several are left out. ``share`` is of the
    fish of that run, null if there are none.
    """
    runs = release_registry(releases).groupBy("TagCode").agg(
        F.min("RaceByCWT").alias("TrueRun"), F.max("RaceByCWT").alias("_other"))
    runs = runs.filter(F.col("TrueRun") == F.col("_other")).drop("_other")
    fish = F.sum(F.coalesce("SumOfCatchCount", F.lit(0)))
    # Summed per code first, so a very common code is a few rows in the join.
    read = clean.filter(F.col("OrganismCode") == C.CHINOOK).groupBy("TagCode", "RaceByLength").agg(fish.alias("fish"))
    found = read.join(runs, "TagCode").groupBy("TrueRun", "RaceByLength").agg(F.sum("fish").alias("fish"))
    # At most one row for each pair of races.
    total = F.sum("fish").over(Window.partitionBy("TrueRun"))
    return found.select("TrueRun", "RaceByLength", "fish", F.when(total != 0, F.col("fish") / total).alias("share"))
