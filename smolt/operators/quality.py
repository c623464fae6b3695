"""Data-quality findings. Each check returns a DataFrame; ``require_empty`` turns one into a halt.

Checks are run as explicit actions before any write: a check folded into a plan
column would be pruned by the optimizer when the column is unused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import in_set, strip_tag_suffix
from smolt.operators.catch import CODE_COLUMNS, ROW_COLUMNS, salmon, sample_cutover_flags
from smolt.operators.joins import bounded_broadcast
from smolt.operators.origin import MAX_BROADCAST_RELEASES


class CheckFailed(RuntimeError):
    """A data-quality check that must pass before results are written found problems."""


def require_empty(findings: DataFrame, what: str, show: int = 5) -> None:
    """Raises ``CheckFailed`` when ``findings`` has rows (reads at most ``show`` of them)."""
    sample = findings.limit(show).collect()
    if sample:
        rows = "; ".join(str(r.asDict()) for r in sample)
        raise CheckFailed(f"{what}: {rows}")


def reconcile_totals(
    catch: DataFrame, corrected: DataFrame, valid: DataFrame, cutover: dt.date, tolerance: int
) -> DataFrame:
    """Fish totals before and after splicing in the corrected tag rows, for replaced rows and all rows.

    Catch counts are summed per sample and mark class before meeting the sample
    table, so a sample with very many catch rows reaches the join as two rows.
    Missing counts are skipped.
    """
    flags = sample_cutover_flags(valid, cutover)
    per_sample = salmon(catch).groupBy(
        "SampleID", in_set("MarkCode", C.UNMARKED_MARKS).alias("_unmarked")
    ).agg(F.sum("Count").alias("_n"))
    replaced = F.col("_pre") & ~F.col("_unmarked")
    before = per_sample.join(flags, "SampleID").agg(
        F.sum("_n").alias("_all_before"),
        F.sum(F.when(replaced, F.col("_n"))).alias("_replaced_before"),
        F.sum(F.when(~replaced, F.col("_n"))).alias("_kept"),
    )
    added = corrected.join(flags.filter(F.col("_pre")), "SampleID", "left_semi").select(F.sum("CWTCount")).scalar()
    both = before.withColumn("_added", added)
    all_after = F.when(
        F.col("_kept").isNull() & F.col("_added").isNull(), F.lit(None).cast("long")
    ).otherwise(F.coalesce(F.col("_kept"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0)))
    rows = F.array(
        F.struct(F.lit("replaced").alias("scope"), F.col("_replaced_before").alias("before"),
                 F.col("_added").alias("after")),
        F.struct(F.lit("all").alias("scope"), F.col("_all_before").alias("before"), all_after.alias("after")),
    )
    out = both.select(F.explode(rows).alias("_r")).select("_r.scope", "_r.before", "_r.after")
    diff = F.col("after") - F.col("before")
    return out.withColumn("difference", diff).withColumn("within", F.abs(diff) <= tolerance)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, value), a missing value counted as one value; ``df`` has its numbers of rows as ``rows``."""
    stacked = df.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value", "rows")
    return stacked.groupBy("column_name", "value").agg(F.sum("rows").alias("rows"))


def code_value_counts(code_counts: DataFrame) -> DataFrame:
    return value_counts(code_counts, CODE_COLUMNS)


def forbidden_value_check(df: DataFrame, column: str, value: str) -> DataFrame:
    """One row: whether any row holds ``value`` in ``column``, and how many do; ``df`` has its numbers of rows as ``rows``."""
    found = F.coalesce(F.sum(F.when(F.col(column) == value, F.col("rows"))), F.lit(0))
    return df.agg(found.alias("adult_rows")).select(
        (F.col("adult_rows") > 0).alias("any_adult"), "adult_rows"
    )


def duplicate_tag_audit(releases: DataFrame, clean: DataFrame) -> DataFrame:
    """Chinook catch under the base code of each re-used (starred) release code, by tag race."""
    bases = (
        releases.filter(F.col("tag_code_or_release_id").contains("*"))
        .select(strip_tag_suffix("tag_code_or_release_id").alias("TagCode"))
        .distinct()
    )
    # Re-used codes are a small part of the registry; beyond the bound the semi-join shuffles.
    chn = clean.filter(F.col("OrganismCode") == C.CHINOOK).join(
        bounded_broadcast(bases, MAX_BROADCAST_RELEASES), "TagCode", "left_semi"
    )
    return chn.groupBy("RaceByTag").agg(
        F.sum("SumOfCatchCount").alias("fish"), F.count(F.lit(1)).alias("rows")
    )


def field_year_check(monthly_tables: dict[str, DataFrame], year: int) -> DataFrame:
    """Monthly rows whose field year is missing or not the report year, per table and year."""
    parts = [
        df.select(F.lit(name).alias("table_name"), "FieldYear") for name, df in monthly_tables.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (
        stacked.filter(~F.col("FieldYear").eqNullSafe(year))
        .groupBy("table_name", "FieldYear")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def origin_domain_check(*tables: DataFrame) -> DataFrame:
    """Origin values with no display label (a missing origin included)."""
    stacked = tables[0].select("Origin")
    for t in tables[1:]:
        stacked = stacked.unionByName(t.select("Origin"))
    return stacked.filter(~in_set("Origin", tuple(C.ORIGIN_LABELS))).distinct()
