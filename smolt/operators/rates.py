"""Zero-filled catch per unit effort and its nested unweighted means.

Every sample counts for every category (race group x origin) of its gear's
domain, with zero catch where nothing was caught. Monthly means are means of
means: samples within a station-day, stations within a site-day, days within a
site-month for trawls; samples within a station-month, stations within a
region-month for seines. An unsampled day or month is absent, not zero. CPUE
follows IEEE rules, so a zero-volume seine gives +Infinity for a catch and NaN
(skipped by every mean) for no catch.

Two forms are provided:

* ``sample_cpue`` materializes the dense sample x category grid; it is itself a
  published table.
* ``nested_means`` computes the same means without the grid. Only non-zero cells
  travel through the shuffles; the number of contributing children at each
  level is counted from effort alone, and the zero fill happens on the small
  monthly result. The grid holds up to a dozen rows per sample, so this keeps the
  shuffled volume proportional to the catch instead of samples x categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import ieee_divide

TRAWL_LEVELS = (
    ("FieldYear", "MONTH", "DAY", "description", "StationCode"),
    ("FieldYear", "MONTH", "DAY", "description"),
    ("FieldYear", "MONTH", "description"),
)
SEINE_LEVELS = (
    ("FieldYear", "MONTH", "RegionCode", "StationCode"),
    ("FieldYear", "MONTH", "RegionCode"),
)


def _nan() -> Column:
    return F.lit(float("nan"))


def wild_if_missing(counts: DataFrame, effort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``Wild`` (per ``by`` group) when some effort sample has no row in ``counts``.

    Count rows only exist for samples of the effort, so a sample is missing exactly
    when fewer distinct samples appear in the counts than in the effort. The effort
    size is a scalar subquery, computed once.
    """
    n_effort = effort.select(F.count(F.lit(1))).scalar()
    seen = counts.groupBy(*by).agg(F.countDistinct("SampleID").alias("_n_seen"))
    return seen.filter(F.col("_n_seen") < n_effort).select(*by, F.lit(C.WILD).alias("Origin"))


def category_domain(counts: DataFrame, effort: DataFrame, group_col: str | None = None) -> DataFrame:
    """Categories every sample is crossed with: observed groups x observed origins.

    Origins include ``Wild`` when some sample has no row. Both are taken over all
    years. Groups are non-null values of ``group_col``. Both sides are bounded by
    the code lists (at most three race groups or four races, and five origins), so
    their product has at most 20 rows whatever the data volume.
    """
    origins = counts.select("Origin").unionByName(wild_if_missing(counts, effort)).distinct()
    if group_col is None:
        return origins
    groups = counts.select(group_col).filter(F.col(group_col).isNotNull()).distinct()
    return groups.crossJoin(F.broadcast(origins))


def per_group_domain(counts: DataFrame, effort: DataFrame, group_col: str, groups: Sequence[str]) -> DataFrame:
    """Categories of separate series: each group keeps the origins seen in that group only.

    A group with no catch at all has only ``Wild``.
    """
    seen = counts.select(group_col, "Origin").filter(F.col(group_col).isin(list(groups)))
    all_groups = counts.sparkSession.createDataFrame([(g,) for g in groups], f"{group_col} string")
    n_effort = effort.select(F.count(F.lit(1))).scalar()
    seen_samples = counts.groupBy(group_col).agg(F.countDistinct("SampleID").alias("_n_seen"))
    missing = (
        all_groups.join(seen_samples, group_col, "left")
        .filter(F.coalesce(F.col("_n_seen"), F.lit(0)) < n_effort)
        .select(group_col, F.lit(C.WILD).alias("Origin"))
    )
    return seen.unionByName(missing).distinct()


def sample_cpue(
    effort: DataFrame, counts: DataFrame, domain: DataFrame, cats: Sequence[str], effort_cols: Sequence[str]
) -> DataFrame:
    """Dense grid: every effort sample x every domain category, absent counts 0, CPUE = Count / Volume.

    A sample's counts, at most one for each category, are gathered into a map that
    is joined to the sample before the grid is made, so no grid row is shuffled.
    """
    cats = list(cats)
    # Texts are found faster in a map than structs; categories of the domain are never null.
    key = F.concat_ws("\n", *cats).alias("_key")
    found = counts.dropna(subset=cats).groupBy("SampleID").agg(
        F.map_from_entries(F.collect_list(F.struct(key, "Count"))).alias("_counts"))
    grid = effort.select(*effort_cols).join(found, "SampleID", "left").crossJoin(F.broadcast(domain.select(*cats, key)))
    count = F.coalesce(F.try_element_at("_counts", F.col("_key")), F.lit(0)).cast("long")
    return grid.withColumn("Count", count).drop("_counts", "_key").withColumn("CPUE", ieee_divide("Count", "Volume"))


def usable_samples(effort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of samples: number (``_always``) of those with a mean whatever the category.

    A sample always has a mean when its volume is a non-zero number.
    """
    ok = (~F.isnan("Volume") & (F.col("Volume") != 0)).cast("int")
    return effort.select(*keys, ok.alias("_ok")).groupBy(*keys).agg(F.sum("_ok").alias("_always"))


def _level_counts(usable: DataFrame, levels: Sequence[Sequence[str]]) -> list[DataFrame]:
    """Per level: number of children whose mean exists whatever the category, from the ``usable_samples`` of the first.

    A group always has a mean when at least one child always has one.
    """
    current = usable
    out = [current]
    for keys in levels[1:]:
        current = current.groupBy(*keys).agg(F.count(F.when(F.col("_always") > 0, 1)).alias("_always"))
        out.append(current)
    return out


def sparse_means(
    effort: DataFrame, counts: DataFrame, cats: Sequence[str], levels: Sequence[Sequence[str]],
    usable: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Nested means of the non-zero cells only, and the per-group counts needed to zero-fill them.

    Returns ``(sparse, top_counts)``: ``sparse`` has the top-level keys, the
    categories and ``_sparse_mean`` for every (group, category) with some catch;
    ``top_counts`` has one row per sampled top-level group with ``_always``, the
    number of children whose mean exists whatever the category. ``usable`` are the
    ``usable_samples`` of the first level, where they are at hand.
    """
    cats = list(cats)
    level_counts = _level_counts(usable_samples(effort, levels[0]) if usable is None else usable, levels)
    # A missing count stands for 0 in the grid, so those cells go with the zeros.
    cells = counts.filter(F.col("Count") != 0).select(
        "SampleID", *cats, "Count"
    )
    keyed = cells.join(effort.select("SampleID", "Volume", *levels[0]), "SampleID")
    cpue = ieee_divide("Count", "Volume")
    volume_ok = ~F.isnan("Volume") & (F.col("Volume") != 0)
    # Samples -> first level. Zero cells of samples with a usable volume add 0 to the sum.
    current = keyed.select(
        *levels[0], *cats,
        F.when(~F.isnan(cpue), cpue).alias("_value"),
        (~F.isnan(cpue) & ~volume_ok).cast("int").alias("_extra"),
    )
    for depth, keys in enumerate(levels):
        sums = current.groupBy(*keys, *cats).agg(
            F.sum("_value").alias("_sum"), F.sum("_extra").alias("_extra_children")
        )
        with_counts = sums.join(level_counts[depth], list(keys))
        n = F.col("_always") + F.col("_extra_children")
        mean = F.when(n > 0, F.coalesce(F.col("_sum"), F.lit(0.0)) / n).otherwise(_nan())
        if depth + 1 < len(levels):
            current = with_counts.select(
                *levels[depth + 1], *cats,
                F.when(~F.isnan(mean), mean).alias("_value"),
                (~F.isnan(mean) & (F.col("_always") == 0)).cast("int").alias("_extra"),
            )
        else:
            current = with_counts.select(*keys, *cats, mean.alias("_sparse_mean"))
    return current, level_counts[-1]


def fill_means(grid: DataFrame, sparse: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero fill: every grid row (top-level group x category, with ``_always``) gets its mean.

    A category without catch in a group averages to 0 when the group has children
    with a usable volume, else NaN; NaN means are dropped.
    """
    keys = list(keys)
    joined = grid.join(sparse, [grid[k].eqNullSafe(sparse[k]) for k in keys], "left").select(
        *[grid[c] for c in grid.columns], sparse["_sparse_mean"]
    )
    avg = F.coalesce(F.col("_sparse_mean"), F.when(F.col("_always") > 0, F.lit(0.0)).otherwise(_nan()))
    return joined.withColumn("AvgCPUE", avg).drop("_sparse_mean", "_always").filter(~F.isnan("AvgCPUE"))


def nested_means(
    effort: DataFrame,
    counts: DataFrame,
    domain: DataFrame,
    cats: Sequence[str],
    levels: Sequence[Sequence[str]],
    usable: DataFrame | None = None,
) -> DataFrame:
    """Zero-filled nested unweighted mean CPUE per top-level group and category, NaN means dropped.

    ``effort`` holds SampleID, Volume and the level keys; ``counts`` holds SampleID,
    the category columns and Count (zero cells may be absent); ``levels`` run from
    the finest grouping of samples to the published one. ``domain`` is small
    (bounded by the code lists) and broadcast. For ``usable`` see ``sparse_means``.
    """
    cats = list(cats)
    sparse, top_counts = sparse_means(effort, counts, cats, levels, usable)
    grid = top_counts.crossJoin(F.broadcast(domain.select(*cats)))
    return fill_means(grid, sparse, list(levels[-1]) + cats)


def dense_nested_means(cpue: DataFrame, cats: Sequence[str], levels: Sequence[Sequence[str]]) -> DataFrame:
    """Nested means straight from the dense grid (NaN skipped, NaN means dropped).

    The literal form of ``nested_means``; kept as its cross-check.
    """
    cats = list(cats)
    current = cpue.select(*levels[0], *cats, F.col("CPUE").alias("_v"))
    for keys in levels:
        current = current.groupBy(*keys, *cats).agg(F.avg(F.nanvl(F.col("_v"), F.lit(None))).alias("_v"))
        current = current.withColumn("_v", F.coalesce(F.col("_v"), _nan()))
    return current.withColumnRenamed("_v", "AvgCPUE").filter(~F.isnan("AvgCPUE"))


def annual_means(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unweighted mean of the monthly means present, per ``keys``.

    Monthly tables are bounded by sites x months x years x categories, whatever the
    number of samples, so this aggregate is small.
    """
    return monthly.groupBy(*keys).agg(F.avg(F.nanvl(F.col("AvgCPUE"), F.lit(None))).alias("AvgCPUE"))
