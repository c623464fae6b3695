"""Numbering the rows of a table of any size in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smolt.sources.sinks import checkpointed


def numbered(df: DataFrame, keys: Sequence[str], name: str = "Position") -> DataFrame:
    """``df`` with its rows numbered from 1 without gaps, ascending by ``keys``, nulls after every value.

    The table is cut into ranges of all keys together, so a very common first key
    is spread over several ranges, and each range is sorted by a task of its own. A
    row's number is its place in its range plus the rows of the ranges before, which
    needs one count per range. The sorted table is checkpointed between the two
    steps, so both see the same ranges even after a lost executor. ``keys`` should
    identify a row; rows that are equal in all of them are numbered in any order.
    """
    order = [F.col(k).asc_nulls_last() for k in keys]
    # The id holds the range in its upper bits and the place within the range in the lower 33.
    ranged = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()))
    of_range = F.shiftright("_at", 33)
    # One row for each range, whatever the size of the table.
    sizes = ranged.groupBy(of_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    return (
        ranged.withColumn("_range", of_range)
        .join(F.broadcast(starts), "_range")
        .select((F.col("_before") + place + 1).alias(name), *df.columns)
    )
