"""Join helpers: broadcast only what is proven small, and spread keys that very many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts no more than one row beyond them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a large
    table; beyond the bound Spark plans a shuffle join, whose skewed partitions
    adaptive execution can split.
    """
    if is_small(df, max_rows):
        return F.broadcast(df)
    return df


# Tasks over which the rows of one key are dealt.
SPREAD = 8


def spread_join(rows: DataFrame, keyed: DataFrame, key: str, by: list[str], how: str = "inner") -> DataFrame:
    """Joins ``rows`` to ``keyed``, which has one row per ``key``, with the rows of each key dealt over several tasks.

    Rows are dealt by the columns ``by``, and ``keyed`` is repeated for each share, so
    it should be much the smaller side. A key with a large part of all rows then
    doesn't end up in one task. Where ``keyed`` is small enough to be broadcast,
    Spark still does that and nothing is shuffled.
    """
    shares = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*by), F.lit(SPREAD)).cast("int"))
    return dealt.join(keyed.withColumn("_share", F.explode(shares)), [key, "_share"], how).drop("_share")
