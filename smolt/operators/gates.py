"""Catch rates on days with the channel gate open and closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smolt.functions import month_abbrev, parse_mdy
from smolt.operators import rates as R

DAILY_LEVELS = (("SampleDate", "Location", "StationCode"), ("SampleDate", "Location"))
STATES = ("open", "closed")


def gate_days(gate_log: DataFrame) -> DataFrame:
    """(SampleDate, gate): dates on which all rows that say ``open`` or ``closed`` say the same."""
    stated = gate_log.filter(F.col("Status").isin(*STATES)).select(parse_mdy("Date").alias("SampleDate"), "Status")
    of_day = stated.filter(F.col("SampleDate").isNotNull()).groupBy("SampleDate").agg(
        F.min("Status").alias("gate"), F.max("Status").alias("_other"))
    return of_day.filter(F.col("gate") == F.col("_other")).drop("_other")


def gate_passage(effort: DataFrame, catches: DataFrame, species: DataFrame, gate_log: DataFrame) -> DataFrame:
    """Mean daily catch rate per location, species and calendar month, apart for days with the gate open and closed.

    ``effort`` has (SampleID, SampleDate, Location, StationCode, Volume), ``catches``
    the fish of each sample and species (samples without fish may be absent),
    ``species`` every species to report, a handful. A location's daily rate is the
    mean over its stations of the mean over their samples. Samples without volume
    are left out. A day without catch adds nothing to a sum of rates, so only its
    number is needed.
    """
    swept = effort.filter(F.col("Volume") != 0)
    # The log has one date for each day of the survey, whatever the number of samples.
    gates = F.broadcast(gate_days(gate_log))
    daily, sampled = R.sparse_means(swept, catches, ["Species"], DAILY_LEVELS)
    keys = ["Location", month_abbrev("SampleDate").alias("MONTH")]

    def per_state(value, what: str) -> list:
        return [value(F.col("gate") == state).alias(f"_{state}_{what}") for state in STATES]

    days = sampled.join(gates, "SampleDate").groupBy(*keys).agg(*per_state(F.count_if, "days"))
    rates = daily.join(gates, "SampleDate").groupBy(*keys, "Species").agg(
        *per_state(lambda open_: F.sum(F.when(open_, F.col("_sparse_mean"))), "rate"))
    found = days.crossJoin(F.broadcast(species)).join(rates, ["Location", "MONTH", "Species"], "left")
    mean = lambda state: F.when(F.col(f"_{state}_days") > 0, F.coalesce(f"_{state}_rate", F.lit(0.0)) / F.col(f"_{state}_days"))
    return found.select(
        "Location", "Species", "MONTH", *(F.col(f"_{s}_days").alias(f"{s}_days") for s in STATES),
        *(mean(s).alias(f"{s}_rate") for s in STATES))
