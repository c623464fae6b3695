"""Agreement between the current seine averaging and an older week-based averaging.

Current: samples within a station-month, then stations within a region-month.
Older: samples within a station-week, stations within a region-week, weeks
within a region-month. Weeks are the 7-day blocks of a calendar month (days
1-7, 8-14, ...), so they nest inside months. The two region-month means are
paired per category and compared by a least-squares line of current on older.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smolt.operators.rates import SEINE_LEVELS, nested_means

CATS = ("CustomRaceGroup", "Origin")
WEEK_LEVELS = (
    ("FieldYear", "MONTH", "RegionCode", "StationCode", "WEEK"),
    ("FieldYear", "MONTH", "RegionCode", "WEEK"),
    ("FieldYear", "MONTH", "RegionCode"),
)


def compare_averaging(seine: DataFrame, counts: DataFrame, domain: DataFrame) -> DataFrame:
    """One row for each race group: points compared, slope, intercept and R^2 of current on older region-month means."""
    effort = seine.select(
        "SampleID", "Volume", "FieldYear", "MONTH", "RegionCode", "StationCode",
        (F.floor((F.col("DAY") - 1) / 7) + 1).cast("int").alias("WEEK"),
    )
    cells = counts.filter(F.col("CustomRaceGroup").isNotNull()).select("SampleID", *CATS, "Count")
    current = nested_means(effort.drop("WEEK"), cells, domain, CATS, SEINE_LEVELS).withColumnRenamed(
        "AvgCPUE", "current"
    )
    older = nested_means(effort, cells, domain, CATS, WEEK_LEVELS).withColumnRenamed("AvgCPUE", "older")
    keys = ["FieldYear", "MONTH", "RegionCode", *CATS]
    pairs = current.join(older, keys).filter(
        ~F.isnan("current") & ~F.isnan("older")
        & (F.abs("current") != float("inf")) & (F.abs("older") != float("inf"))
    )
    return pairs.groupBy("CustomRaceGroup").agg(
        F.regr_count("current", "older").alias("points"),
        F.regr_slope("current", "older").alias("slope"),
        F.regr_intercept("current", "older").alias("intercept"),
        F.regr_r2("current", "older").alias("r_squared"),
    )
