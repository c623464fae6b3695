"""Hatchery release registry: run decoding and marked/unmarked release counts per tag code.

Each release row has four (mark, count) slots. A slot counts as marked when its
mark is a clip code, unmarked when it is ``0000`` or missing, and unknown when
it is ``0009``, ``9000``, ``9009`` or missing, so a missing mark is both
unmarked and unknown. The ratio of unmarked to marked fish later expands tagged
catch into expected unmarked hatchery fish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smolt import config as C
from smolt.functions import ieee_divide, in_set, lookup

REGISTRY_COLUMNS = (
    "TagCode", "RaceByCWT", "first_release_date", "MarkedCount", "UnmarkedCount", "Unknown", "Totalcount",
    "RatioUnmarkedvsMarked",
)


def text_column_check(schema: T.StructType) -> list[tuple[str, bool]]:
    """(column, is text) for the release code and the four mark columns of a stored schema."""
    types = {f.name: f.dataType for f in schema.fields}
    return [(c, isinstance(types.get(c), (T.StringType, T.VarcharType, T.CharType))) for c in C.RELEASE_TEXT_COLUMNS]


def require_text_columns(schema: T.StructType) -> None:
    """Rejects a release table whose code or mark columns are not stored as text."""
    bad = [c for c, ok in text_column_check(schema) if not ok]
    if bad:
        raise TypeError(f"release columns must be text, found other types in: {', '.join(bad)}")


def _slot_sum(pick) -> Column:
    total = F.lit(0.0)
    for mark, count in C.RELEASE_SLOTS:
        n = F.coalesce(F.col(count), F.lit(0.0))
        total = total + F.when(pick(F.col(mark)), n).otherwise(F.lit(0.0))
    return total


def release_registry(releases: DataFrame) -> DataFrame:
    """One row per release row (repeats kept) with decoded run, counts and ratio.

    Per-row arithmetic only: no shuffle.
    """
    return releases.select(
        F.col("tag_code_or_release_id").alias("TagCode"),
        lookup("run", C.RUN_CODES).alias("RaceByCWT"),
        "first_release_date",
        _slot_sum(lambda m: m.isNotNull() & ~m.isin(C.UNCLIPPED_MARK, *C.UNKNOWN_MARKS)).alias("MarkedCount"),
        _slot_sum(lambda m: in_set(m, (C.UNCLIPPED_MARK, None))).alias("UnmarkedCount"),
        _slot_sum(lambda m: in_set(m, C.UNKNOWN_MARKS + (None,))).alias("Unknown"),
        _slot_sum(lambda m: F.lit(True)).alias("Totalcount"),
    ).withColumn("RatioUnmarkedvsMarked", ieee_divide("UnmarkedCount", "MarkedCount"))


def release_code_distinct_values(releases: DataFrame) -> DataFrame:
    """Distinct values (null included) of the release code and four mark columns."""
    stacked = releases.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in C.RELEASE_TEXT_COLUMNS
                ]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    return stacked.distinct()


def release_code_preview(releases: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` smallest distinct release codes in binary string order."""
    return (
        releases.select("tag_code_or_release_id")
        .filter(F.col("tag_code_or_release_id").isNotNull())
        .distinct()
        .orderBy("tag_code_or_release_id")
        .limit(n)
    )
