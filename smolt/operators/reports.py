"""Publishing: combined report tables with display labels, figure series and the gate log.

The combined tables stack the four monthly (or annual) report tables under a
common Location / Species key with origin, location and area labels. Figure
series select areas and species panels and scale CPUE to fish per 10,000 m3.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import ieee_divide, in_set, lookup, month_abbrev, parse_mdy
from smolt.operators.effort import region_location

LOCATION_LABELS = {loc: label for loc, label, _ in C.LOCATIONS}
LOCATION_AREAS = {loc: area for loc, _, area in C.LOCATIONS}


def _labelled(df: DataFrame, with_month: bool) -> DataFrame:
    cols = ["FieldYear"] + (["MONTH"] if with_month else []) + ["Location", "Species", "Origin"]
    return df.select(
        *cols,
        lookup("Origin", C.ORIGIN_LABELS).alias("OriginLabel"),
        lookup("Location", LOCATION_LABELS).alias("Label"),
        lookup("Location", LOCATION_AREAS).alias("Area"),
        "AvgCPUE",
    )


def combine_reports(
    chn_trawl: DataFrame, chn_seine: DataFrame, rbt_trawl: DataFrame, rbt_seine: DataFrame, with_month: bool
) -> DataFrame:
    """Stacks the four tables of one kind (monthly or annual) with location, species and labels."""
    month = ["MONTH"] if with_month else []
    chinook = F.concat(F.lit("CHN_"), F.col("CustomRaceGroup"))
    parts = [
        chn_trawl.select("FieldYear", *month, F.col("description").alias("Location"), chinook.alias("Species"),
                         "Origin", "AvgCPUE"),
        chn_seine.select("FieldYear", *month, region_location().alias("Location"), chinook.alias("Species"),
                         "Origin", "AvgCPUE"),
        rbt_trawl.select("FieldYear", *month, F.col("description").alias("Location"),
                         F.lit(C.STEELHEAD).alias("Species"), "Origin", "AvgCPUE"),
        rbt_seine.select("FieldYear", *month, region_location().alias("Location"),
                         F.lit(C.STEELHEAD).alias("Species"), "Origin", "AvgCPUE"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return _labelled(stacked, with_month)


def monthly_series(combined_monthly: DataFrame, cfg: C.SurveyConfig, areas=C.MONTHLY_AREAS) -> DataFrame:
    """Monthly CPUE per 10,000 m3 per area, species panel, location and origin label."""
    require_areas(areas, C.MONTHLY_AREAS)
    excluded = F.lit(False)
    for area, panels in C.AREA_EXCLUDED_PANELS.items():
        excluded = excluded | ((F.col("Area") == area) & F.col("Species").isin(list(panels)))
    return combined_monthly.filter(
        in_set("Area", areas) & in_set("Species", C.SPECIES_PANELS) & ~excluded
    ).select(
        "Area", "Species", "Location", "Label", "OriginLabel", "MONTH",
        (F.col("AvgCPUE") * F.lit(cfg.rate_volume)).alias("CPUE10k"),
    )


def annual_series(combined_annual: DataFrame, cfg: C.SurveyConfig, areas=C.ANNUAL_AREAS) -> DataFrame:
    """Annual CPUE per 10,000 m3 per area, species panel, location and origin label."""
    require_areas(areas, C.MONTHLY_AREAS)
    return combined_annual.filter(in_set("Area", areas) & in_set("Species", C.SPECIES_PANELS)).select(
        "Area", "Species", "Location", "Label", "OriginLabel", "FieldYear",
        (F.col("AvgCPUE") * F.lit(cfg.rate_volume)).alias("CPUE10k"),
    )


def gate_status_counts(gate_log: DataFrame) -> DataFrame:
    """Log rows per calendar month and status, pooled over years; unparseable dates are dropped."""
    parsed = gate_log.withColumn("_date", parse_mdy("Date")).filter(F.col("_date").isNotNull())
    return parsed.groupBy(month_abbrev("_date").alias("MONTH"), "Status").agg(F.count(F.lit(1)).alias("rows"))


def gate_closure_percent(status_counts: DataFrame) -> DataFrame:
    """Percent of log rows closed per month, among rows exactly ``open`` or ``closed``."""
    by_month = status_counts.groupBy("MONTH").agg(
        F.coalesce(F.sum(F.when(F.col("Status") == "open", F.col("rows"))), F.lit(0)).cast("long").alias("open"),
        F.coalesce(F.sum(F.when(F.col("Status") == "closed", F.col("rows"))), F.lit(0)).cast("long").alias("closed"),
    )
    return by_month.withColumn("Percent", ieee_divide(F.col("closed") * 100, F.col("open") + F.col("closed")))


def display_order(series: dict[str, DataFrame]) -> DataFrame:
    """All points of the figure series, each series numbered in the order its figure shows them.

    A series has a few sites, labels and periods, so each is ordered in one task.
    """
    place = lambda column, values: F.array_position(F.array(*map(F.lit, values)), F.col(column))
    parts = []
    for name, df in series.items():
        period = "FieldYear" if "FieldYear" in df.columns else "MONTH"
        rates = "CPUE10k" in df.columns
        text = lambda column: (F.col(column) if rates else F.lit(None)).cast("string").alias(column)
        parts.append(df.select(
            F.lit(name).alias("series"), text("Species"), text("Location"), text("OriginLabel"),
            F.col(period).cast("string").alias("Period"), F.col("CPUE10k" if rates else "Percent").cast("double").alias("Value"),
        ))
    stacked = reduce(DataFrame.unionByName, parts)
    order = Window.partitionBy("series").orderBy(
        place("Species", C.SPECIES_PANELS), place("Location", [location for location, *_ in C.LOCATIONS]),
        place("OriginLabel", dict.fromkeys(C.ORIGIN_LABELS.values())), place("Period", C.FIELD_YEAR_MONTHS), "Period", "Value",
    )
    position = F.row_number().over(order).cast("long").alias("Position")
    return stacked.select("series", position, "Species", "Location", "OriginLabel", "Period", "Value")


def require_areas(areas, known) -> None:
    """Fails on an area that has no figure, which would otherwise give no rows."""
    unknown = set(areas) - set(known)
    if unknown:
        raise ValueError(f"unknown areas: {', '.join(sorted(unknown))}")


def series_of(monthly: DataFrame, annual: DataFrame, gate_log: DataFrame, cfg: C.SurveyConfig) -> dict[str, DataFrame]:
    """The seven figure series from the combined monthly and annual reports."""
    m = monthly_series(monthly, cfg)
    a = annual_series(annual, cfg)
    out = {f"monthly_{area}": m.filter(F.col("Area") == area) for area in C.MONTHLY_AREAS}
    out.update({f"annual_{area}": a.filter(F.col("Area") == area) for area in C.ANNUAL_AREAS})
    out["gate_closure"] = gate_closure_percent(gate_status_counts(gate_log))
    return out
