"""Run timing: when the fish of a season had passed a site, and how long hatchery fish take between sites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smolt import config as C
from smolt.operators import rates as R

# Samples of a station and day, then stations of a site and day.
DAILY_LEVELS = (
    ("FieldYear", "SampleDate", "description", "StationCode"),
    ("FieldYear", "SampleDate", "description"),
)
PASSAGE_SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# A running total this much short of a share has reached it: sums of rates are not exact.
SHARE_TOLERANCE = 1e-9


def share_dates(daily: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """Per ``keys``: the total of ``value``, and for each share the first date on which the running total reaches it.

    ``daily`` has one row per group and SampleDate. Groups are sites within a field
    year, so each holds at most a year of days. Groups that total 0 have no dates.
    """
    keys = list(keys)
    group = Window.partitionBy(*keys)
    so_far = F.sum(value).over(group.orderBy("SampleDate").rowsBetween(Window.unboundedPreceding, 0))
    running = daily.withColumns({"_total": F.sum(value).over(group), "_so_far": so_far}).filter(F.col("_total") > 0)
    reached = F.col("_so_far") / F.col("_total") + F.lit(SHARE_TOLERANCE)
    return running.groupBy(*keys).agg(
        F.max("_total").alias(value),
        *(F.min(F.when(reached >= share, F.col("SampleDate"))).alias(name) for name, share in shares.items()),
    )


def passage_timing(trawl: DataFrame, catches: DataFrame, species: DataFrame) -> DataFrame:
    """Dates by which 10, 50 and 90 percent of a field year's catch rate had passed each trawl site.

    ``catches`` has the fish of each sample and species (samples without fish may be
    absent), ``species`` every species to report, a handful. The daily rate of a
    site is the mean over its stations of the mean over their tows. Days without
    catch add nothing to a running total, so only the others are carried.
    """
    daily, sampled = R.sparse_means(trawl, catches, ["Species"], DAILY_LEVELS)
    keys = ("FieldYear", "description")
    dates = share_dates(daily, (*keys, "Species"), "_sparse_mean", PASSAGE_SHARES)
    grid = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("sampled_days")).crossJoin(F.broadcast(species))
    return grid.join(dates, [*keys, "Species"], "left").select(*keys, "Species", "sampled_days", *PASSAGE_SHARES)


def delta_transit(recoveries: DataFrame, trawl: DataFrame) -> DataFrame:
    """Days from the date by which half of a release's fish were caught at an entrance site to that at the exit site.

    ``recoveries`` has (SampleID, TagCode, fish). One row per tag code, field year
    and entrance where the code was caught at that entrance and at the exit.
    """
    sites = trawl.filter(F.col("description").isin(C.SHERWOOD, C.MOSSDALE, C.CHIPPS))
    keys = ("TagCode", "FieldYear", "description")
    daily = recoveries.join(sites.select("SampleID", "FieldYear", "description", "SampleDate"), "SampleID").groupBy(
        *keys, "SampleDate").agg(F.sum("fish").alias("fish"))
    half = share_dates(daily, keys, "fish", {"half": 0.5})
    entrance = half.filter(F.col("description") != C.CHIPPS).select(
        "TagCode", "FieldYear", F.col("description").alias("Entrance"), F.col("fish").alias("entrance_fish"),
        F.col("half").alias("entrance_date"))
    way_out = half.filter(F.col("description") == C.CHIPPS).select(
        "TagCode", "FieldYear", F.col("fish").alias("exit_fish"), F.col("half").alias("exit_date"))
    return entrance.join(way_out, ["TagCode", "FieldYear"]).select(
        "TagCode", "FieldYear", "Entrance", "entrance_fish", "exit_fish", "entrance_date", "exit_date",
        F.datediff("exit_date", "entrance_date").alias("transit_days"))
