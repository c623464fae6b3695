"""Fork-length tables of fish measured at one trawl site over the last few field years.

The weighted rows (one per length-frequency row, weight = fish) carry all the
information; they are expanded into one row per fish only for the published
tables. Medians, quantiles and binned shares are computed from the weights, so
no per-fish rows are shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import in_set
from smolt.operators.origin import resolve_race

CHINOOK_LENGTH_COLUMNS = ("SampleID", "FieldYear", "Race", "MarkCode", "ForkLength", "StageCode", "N")
STEELHEAD_LENGTH_COLUMNS = ("SampleID", "FieldYear", "MarkCode", "ForkLength", "StageCode", "N")


def _site_years(trawl: DataFrame, cfg: C.SurveyConfig) -> DataFrame:
    return trawl.filter(
        (F.col("description") == cfg.length_site) & F.col("FieldYear").isin(list(cfg.length_field_years))
    ).select("SampleID", "FieldYear")


def checked_weight(c: str = "SumOfCatchCount"):
    """The row's fish count; a negative count stops the job.

    A missing count (a bulk count recorded without a number) expands to no fish;
    ``uncounted_steelhead`` has those rows. Chinook counts must be complete
    (``complete_weight``).
    """
    w = F.col(c)
    return F.when(w < 0, F.raise_error(F.lit("fish count must not be negative"))).otherwise(
        F.coalesce(w, F.lit(0))
    ).cast("long")


def complete_weight(c: str = "SumOfCatchCount"):
    """The row's fish count; a negative or missing count stops the job."""
    # The year comes from the samples, so rows of other sites and years are never tested.
    missing = F.col(c).isNull() & F.col("FieldYear").isNotNull()
    return F.when(missing, F.raise_error(F.lit("fish count must not be missing"))).otherwise(checked_weight(c))


def chinook_length_weights(length_freq: DataFrame, trawl: DataFrame, cfg: C.SurveyConfig) -> DataFrame:
    """Measured Chinook rows of the length site and years with their fish count as ``_w``.

    Only fish with a length race are kept; release data is not used, so the race is
    the tag race, or for "not raced" fish Unknown (marked) or the length race.
    Unknown and Hybrid fish are left out; a missing race is kept. A missing fish count
    stops the job.
    """
    rows = (
        length_freq.filter(F.col("OrganismCode") == C.CHINOOK)
        .join(_site_years(trawl, cfg), "SampleID")
        .filter(in_set("RaceByLength", C.LENGTH_RACES))
        .withColumn("Race", resolve_race(F.col("RaceByTag")))
        .filter(~in_set("Race", (C.UNKNOWN, "Hybrid")) & (F.col("ForkLength") > 0))
    )
    return rows.select(
        "SampleID", "FieldYear", "Race", "MarkCode", "ForkLength", "StageCode", complete_weight().alias("_w")
    )


def measured_steelhead(length_freq: DataFrame, trawl: DataFrame, cfg: C.SurveyConfig) -> DataFrame:
    """Measured steelhead rows of the length site and years."""
    return (
        length_freq.filter(F.col("OrganismCode") == C.STEELHEAD)
        .join(_site_years(trawl, cfg), "SampleID")
        .filter((F.col("ForkLength") > 0) & (F.col("ForkLength") < cfg.max_steelhead_length))
    )


def steelhead_length_weights(length_freq: DataFrame, trawl: DataFrame, cfg: C.SurveyConfig) -> DataFrame:
    """Measured steelhead rows with their fish count as ``_w``."""
    rows = measured_steelhead(length_freq, trawl, cfg)
    return rows.select("SampleID", "FieldYear", "MarkCode", "ForkLength", "StageCode", checked_weight().alias("_w"))


def uncounted_steelhead(length_freq: DataFrame, trawl: DataFrame, cfg: C.SurveyConfig) -> DataFrame:
    """Measured steelhead rows without a fish count: an unknown number of fish that the length table lacks."""
    return measured_steelhead(length_freq, trawl, cfg).filter(F.col("SumOfCatchCount").isNull())


def expand_with_counts(weights: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per fish, with N = fish per (FieldYear, MarkCode).

    The per-group totals are summed from the weights (at most a few years x two
    marks, so broadcast) instead of counting the expanded rows in a window.
    """
    totals = weights.groupBy("FieldYear", "MarkCode").agg(F.sum("_w").alias("N"))
    expanded = weights.filter(F.col("_w") > 0).withColumn(
        "_fish", F.explode(F.array_repeat(F.lit(1), F.col("_w").cast("int")))
    )
    joined = expanded.join(F.broadcast(totals), ["FieldYear", "MarkCode"])
    return joined.select(*columns)


def length_distribution(weights: DataFrame, bin_width: float) -> DataFrame:
    """Fish per fork-length bin and their share of the field year's unmarked fish."""
    unmarked = weights.filter(F.col("MarkCode") == "None")
    bins = unmarked.groupBy(
        "FieldYear", (F.floor(F.col("ForkLength") / bin_width) * bin_width).cast("double").alias("bin_start")
    ).agg(F.sum("_w").alias("fish")).filter(F.col("fish") > 0)
    year = Window.partitionBy("FieldYear")
    return bins.withColumn("share", F.col("fish") / F.sum("fish").over(year))


def length_median(weights: DataFrame) -> DataFrame:
    """Median fork length of unmarked fish per field year (mean of the middle two for an even count)."""
    unmarked = weights.filter((F.col("MarkCode") == "None") & (F.col("_w") > 0))
    return unmarked.groupBy("FieldYear").agg(
        F.sum("_w").alias("fish"),
        F.percentile(F.col("ForkLength"), F.lit(0.5), F.col("_w")).alias("median_length"),
    )


def length_quantiles(weights: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Lower quantiles of fork length per (FieldYear, MarkCode), each a length that occurs.

    The smallest length whose cumulative fish count reaches p x n, computed over
    distinct lengths per group, so the result is exact and well within a 1% rank error.
    """
    per_length = weights.filter(F.col("_w") > 0).groupBy("FieldYear", "MarkCode", "ForkLength").agg(
        F.sum("_w").alias("_fish")
    )
    group = Window.partitionBy("FieldYear", "MarkCode")
    ordered = group.orderBy("ForkLength").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_length.withColumn("_cum", F.sum("_fish").over(ordered)).withColumn("_n", F.sum("_fish").over(group))
    names = {0.25: "q25", 0.5: "q50", 0.75: "q75"}
    aggs = [F.max("_n").alias("n")] + [
        F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_n"), F.col("ForkLength"))).alias(names.get(p, f"q{p}"))
        for p in probabilities
    ]
    return cum.groupBy("FieldYear", "MarkCode").agg(*aggs)
