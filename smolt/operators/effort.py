"""Sampling effort: which tows and hauls count, and the water volume each swept.

A valid sample lies in the report window, was taken in daylight with a trawl or
seine whose gear fished properly and was free of debris. Its swept volume comes
from the flowmeter (trawls) or the haul's dimensions (seines). Trawl and seine
effort then keep only the strata and hauls used for CPUE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import field_year, hour_of_day, in_set, month_abbrev
from smolt.operators.joins import bounded_broadcast

VALID_COLUMNS = (
    "SampleID", "SampleDate", "StationCode", "description", "RegionCode", "MethodCode", "Volume",
    "SeineLength", "SeineWidth", "SeineDepth", "FieldYear", "MONTH", "DAY",
)
TRAWL_COLUMNS = (
    "SampleID", "SampleDate", "StationCode", "description", "RegionCode", "MethodCode", "Volume",
    "FieldYear", "MONTH", "DAY",
)
SEINE_COLUMNS = VALID_COLUMNS
OUTLIER_COLUMNS = (
    "SampleID", "SampleDate", "StationCode", "description", "MethodCode", "Volume", "FieldYear", "MONTH", "DAY",
)

# Largest station list broadcast to every task.
MAX_BROADCAST_STATIONS = 100_000

# First and last hour of the day (inclusive) in which a sample counts as daylight.
DAYLIGHT_HOURS = (6, 18)


def report_window(samples: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Samples dated from ``start`` to ``end``, both inclusive (pushed down to the scan)."""
    return samples.filter(F.col("SampleDate").between(F.lit(start), F.lit(end)))


def distinct_stations(stations: DataFrame) -> DataFrame:
    """One row per station code (repeated station rows are copies, so any one is kept)."""
    return stations.dropDuplicates(["station_code"])


def attach_stations(samples: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join that adds each sample's site (``description``) and seine ``RegionCode``."""
    # The station list is a fixed set of physical sites (tens of rows); it is broadcast after
    # checking that it really is small.
    st = bounded_broadcast(
        distinct_stations(stations).select(F.col("station_code").alias("_station"), "description", "RegionCode"),
        MAX_BROADCAST_STATIONS,
    )
    return samples.join(st, samples["StationCode"] == st["_station"], "left").drop("_station")


def validity_rules() -> list[tuple[str, Column]]:
    """(rule name, passing condition) for each sample rule after the date window."""
    hour = hour_of_day("SampleTime")
    return [
        ("bad time", hour.isNotNull()),
        ("outside daylight", hour.between(*DAYLIGHT_HOURS)),
        ("method", in_set("MethodCode", C.VALID_METHODS)),
        ("gear condition", in_set("GearConditionCode", C.GOOD_GEAR_CONDITIONS)),
        ("debris", in_set("FlowDebris", C.ACCEPTED_DEBRIS)),
    ]


def is_valid_sample() -> Column:
    cond = F.lit(True)
    for _, rule in validity_rules():
        cond = cond & F.coalesce(rule, F.lit(False))
    return cond


def sampled_volume() -> Column:
    """Water swept by a tow or haul, in m3; null for other gear or sites."""
    m = F.col("MethodCode")
    site = F.col("description")
    rev = F.col("FlowmeterDifference")
    return (
        F.when((m == "MWTR") & (site == C.CHIPPS), rev * C.MWTR_CHIPPS_FACTOR * C.FLOWMETER_METRES_PER_REV)
        .when(m == "KDTR", rev * C.KDTR_FACTOR * C.FLOWMETER_METRES_PER_REV)
        .when((m == "MWTR") & (site == C.SHERWOOD), rev * C.MWTR_SHERWOOD_FACTOR * C.FLOWMETER_METRES_PER_REV)
        .when(m == "SEIN", F.col("SeineLength") * F.col("SeineWidth") * F.col("SeineDepth") / 2)
    )


def add_calendar(df: DataFrame, date_col: str = "SampleDate") -> DataFrame:
    return df.withColumns(
        {
            "FieldYear": field_year(date_col),
            "MONTH": month_abbrev(date_col),
            "DAY": F.dayofmonth(date_col),
        }
    )


def valid_samples(samples: DataFrame, stations: DataFrame, cfg: C.SurveyConfig) -> DataFrame:
    """Valid daylight samples of the report window with site, region, volume and calendar.

    One row per SampleID: repeated sample rows are copies, so deduplicating on the
    key alone is exact, and it leaves the result hash-partitioned by SampleID for
    the catch joins that follow.
    """
    kept = report_window(samples, cfg.window_start, cfg.window_end).filter(is_valid_sample())
    with_site = attach_stations(kept, stations).withColumn("Volume", sampled_volume())
    return add_calendar(with_site).select(*VALID_COLUMNS).dropDuplicates(["SampleID"])


def in_trawl_strata() -> Column:
    cond = F.lit(False)
    for method, site in C.TRAWL_STRATA:
        cond = cond | ((F.col("MethodCode") == method) & (F.col("description") == site))
    return F.coalesce(cond, F.lit(False))


def in_volume_range() -> Column:
    lo, hi = C.TRAWL_VOLUME_RANGE
    v = F.col("Volume")
    return F.coalesce((v > lo) & (v < hi), F.lit(False))


def trawl_effort(valid: DataFrame) -> DataFrame:
    """Tows in the trawl strata whose volume lies strictly inside the accepted range."""
    return valid.filter(in_trawl_strata() & in_volume_range()).select(*TRAWL_COLUMNS)


def volume_outliers(valid: DataFrame) -> DataFrame:
    """Tows in the trawl strata rejected by the volume rule, null volumes included."""
    return valid.filter(in_trawl_strata() & ~in_volume_range()).select(*OUTLIER_COLUMNS)


def outlier_count(valid: DataFrame) -> DataFrame:
    """One row: the number of tows removed by the volume rule."""
    return volume_outliers(valid).agg(F.count(F.lit(1)).alias("outliers"))


def seine_rules() -> list[tuple[str, Column]]:
    """(rule name, passing condition) for a valid seine haul to count in seine CPUE.

    Only the haul length is bounded; width and depth are not, and a zero volume is kept.
    """
    return [
        ("length", F.coalesce(F.col("SeineLength") <= C.MAX_SEINE_LENGTH, F.lit(False))),
        ("no volume", F.col("Volume").isNotNull()),
        ("no region", F.col("RegionCode").isNotNull()),
        ("excluded station", ~in_set("StationCode", C.EXCLUDED_SEINE_STATIONS)),
    ]


def seine_effort(valid: DataFrame) -> DataFrame:
    """Beach seine hauls used for CPUE."""
    cond = F.col("MethodCode") == "SEIN"
    for _, rule in seine_rules():
        cond = cond & rule
    return valid.filter(cond).select(*SEINE_COLUMNS)


def seine_outliers(valid: DataFrame) -> DataFrame:
    """Valid seine hauls left out of seine CPUE, each with the first seine rule it failed."""
    reason = None
    for name, rule in seine_rules():
        reason = (F.when(~rule, F.lit(name)) if reason is None else reason.when(~rule, F.lit(name)))
    return (
        valid.filter(F.col("MethodCode") == "SEIN")
        .withColumn("failed_rule", reason)
        .filter(F.col("failed_rule").isNotNull())
        .select(*SEINE_COLUMNS, "failed_rule")
    )


def region_location(region: Column | str = "RegionCode") -> Column:
    col = F.col(region) if isinstance(region, str) else region
    return F.concat(F.lit("region_"), col.cast("string"))


def effort_summary(trawl: DataFrame, seine: DataFrame) -> DataFrame:
    """Samples and swept volume per gear, location and field-year month."""
    both = trawl.select(
        F.lit("trawl").alias("Gear"), F.col("description").alias("Location"), "FieldYear", "MONTH", "Volume"
    ).unionByName(
        seine.select(
            F.lit("seine").alias("Gear"), region_location().alias("Location"), "FieldYear", "MONTH", "Volume"
        )
    )
    return both.groupBy("Gear", "Location", "FieldYear", "MONTH").agg(
        F.count(F.lit(1)).alias("Samples"), F.sum("Volume").alias("TotalVolume")
    )


def quarantine(samples: DataFrame, cfg: C.SurveyConfig) -> DataFrame:
    """Input sample rows left out of valid samples, with the first rule each one failed."""
    in_window = F.coalesce(F.col("SampleDate").between(F.lit(cfg.window_start), F.lit(cfg.window_end)), F.lit(False))
    reason = F.when(~in_window, F.lit("outside window"))
    for name, rule in validity_rules():
        reason = reason.when(~F.coalesce(rule, F.lit(False)), F.lit(name))
    return samples.withColumn("failed_rule", reason).filter(F.col("failed_rule").isNotNull())
