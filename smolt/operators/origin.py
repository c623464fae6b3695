"""Splitting catch into marked hatchery, unmarked hatchery, wild and unknown origin.

Chinook: tagged marked fish stand for ``ratio`` unmarked hatchery fish each,
where ``ratio`` is their release's unmarked-to-marked ratio. Per sample and race
group the expected unmarked hatchery fish are rounded half to even and capped at
the unmarked catch; the rest is wild. Before the field year 2008, only marked
fish are known in some race groups and every other fish is of unknown origin.

Steelhead: marked fish are hatchery, every unmarked fish is wild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import all_present_sum, in_set

EXPANSION_COLUMNS = (
    "SampleID", "FieldYear", "OrganismCode", "TagCode", "RatioUnmarkedvsMarked", "Race", "MarkCode",
    "SumOfCatchCount", "Marked_Count", "Marked_Count_per_tagcode", "Unmarked_Count_per_tagcode",
)
CHINOOK_COUNT_COLUMNS = ("SampleID", "FieldYear", "OrganismCode", "CustomRaceGroup", "Total_CHN", "Origin", "Count")
INDEX_COUNT_COLUMNS = ("SampleID", "FieldYear", "Race", "Total_CHN", "Origin", "Count")
STEELHEAD_COUNT_COLUMNS = ("SampleID", "FieldYear", "OrganismCode", "Total_RBT", "Origin", "Count")


# Largest release registry broadcast to every task (about 50 bytes a row once projected).
MAX_BROADCAST_RELEASES = 1_000_000


def filled_ratio(c: Column | str = "RatioUnmarkedvsMarked") -> Column:
    """Release ratio with a missing or NaN value made 0 (an infinite ratio is kept)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0))


def release_lookup(registry: DataFrame) -> DataFrame:
    """Registry rows keyed by code, with ``_k``: registry rows sharing the code and filled ratio.

    A catch row is repeated once per matching registry row, so a (sample, tag,
    ratio) group holds ``_k`` copies of each of its catch rows.
    """
    same = Window.partitionBy("_reg_tag", "_ratio")
    return registry.select(
        F.col("TagCode").alias("_reg_tag"), "RaceByCWT", "RatioUnmarkedvsMarked",
        filled_ratio().alias("_ratio"),
    ).withColumn("_k", F.count(F.lit(1)).over(same)).drop("_ratio")


def attach_releases(catch: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join of catch to the release registry on tag code; a missing code matches a missing code.

    Adds ``RaceByCWT``, ``RatioUnmarkedvsMarked`` and ``_k`` (see ``release_lookup``).
    Repeated registry rows repeat the catch row, as in the registry itself.
    Untagged rows are most of the catch; in a hash join their null keys would all
    land in one partition. They are therefore kept out of the join: they take the
    release columns of null-coded registry rows, which are looked up by a join on
    a constant key only when the registry has any (release codes are normally
    never missing). The registry is broadcast when it has at most
    ``MAX_BROADCAST_RELEASES`` rows; a larger one is joined by shuffle, and a code
    far more common than the others is then split by adaptive skew handling.
    """
    reg = release_lookup(registry)
    rows, null_coded_rows = registry.agg(
        F.count(F.lit(1)), F.count(F.when(F.col("TagCode").isNull(), 1))
    ).first()
    coded = reg.filter(F.col("_reg_tag").isNotNull())
    if rows <= MAX_BROADCAST_RELEASES:
        coded = F.broadcast(coded)
    tagged = catch.filter(F.col("TagCode").isNotNull())
    tagged = tagged.join(coded, tagged["TagCode"] == coded["_reg_tag"], "left").drop("_reg_tag")
    untagged = catch.filter(F.col("TagCode").isNull())
    if null_coded_rows == 0:
        untagged = untagged.withColumns({
            "RaceByCWT": F.lit(None).cast("string"),
            "RatioUnmarkedvsMarked": F.lit(None).cast("double"),
            "_k": F.lit(None).cast("long"),
        })
    else:
        null_coded = reg.filter(F.col("_reg_tag").isNull()).drop("_reg_tag")
        untagged = untagged.withColumn("_null_key", F.lit(0)).join(
            null_coded.withColumn("_null_key", F.lit(0)), "_null_key", "left"
        ).drop("_null_key")
    return tagged.unionByName(untagged)


def resolve_race(r: Column) -> Column:
    """Final race from a resolved tag race ``r``: a "not raced" value gives Unknown for
    marked fish and the length race for unmarked fish; a missing ``r`` stays missing."""
    not_raced = F.coalesce(r == C.NOT_RACED, F.lit(False))
    return (
        F.when(not_raced, F.when(F.col("MarkCode") == "Marked", F.lit(C.UNKNOWN))
               .when(F.col("MarkCode") == "None", F.col("RaceByLength")))
        .otherwise(r)
    )


def expand_tags(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Release race and ratio, marked count per tag and the expected unmarked hatchery fish it stands for.

    ``rows`` are catch rows with ``MarkCode`` ``Marked`` or ``None``. The marked total
    of a (sample, species, tag, ratio) group is repeated on each of its marked, tagged
    rows, so a tag spread over several rows is expanded once per row; an unmarked
    row in the group makes the total 0. A missing or NaN ratio is 0.

    The group total is taken per (sample, species, tag) before the registry join,
    with a window keyed by sample: a window over the joined rows would inherit the
    registry join's partitioning by tag code and keep a very common code in one
    task. Each catch row then matches ``_k`` registry rows of its code and ratio,
    which multiplies the group total by ``_k``.
    """
    w = Window.partitionBy("SampleID", "OrganismCode", "TagCode")
    raw = F.when(F.col("MarkCode") == "Marked", F.col("SumOfCatchCount"))
    group_total = F.when(F.count(raw).over(w) == F.count(F.lit(1)).over(w), F.sum(raw).over(w))
    joined = attach_releases(rows.withColumn("_tag_total", group_total), registry)
    marked = F.col("MarkCode") == "Marked"
    per_tag = F.coalesce(
        F.when(marked & F.col("TagCode").isNotNull(), F.col("_tag_total") * F.coalesce(F.col("_k"), F.lit(1))),
        F.lit(0),
    ).cast("long")
    return (
        joined.withColumn("RatioUnmarkedvsMarked", filled_ratio())
        .withColumn("Marked_Count", F.coalesce(F.when(marked, F.col("SumOfCatchCount")), F.lit(0)).cast("long"))
        .withColumn("Marked_Count_per_tagcode", per_tag)
        .withColumn(
            "Unmarked_Count_per_tagcode",
            F.coalesce(F.nanvl(F.col("RatioUnmarkedvsMarked") * F.col("Marked_Count_per_tagcode"), F.lit(0.0)),
                       F.lit(0.0)),
        )
        .drop("_tag_total", "_k")
    )


def chinook_expansion(clean: DataFrame, registry: DataFrame, effort: DataFrame) -> DataFrame:
    """Report profile: per Chinook catch row of the effort's samples, race and tag expansion."""
    chn = clean.filter(F.col("OrganismCode") == C.CHINOOK).join(effort.select("SampleID", "FieldYear"), "SampleID")
    expanded = expand_tags(chn, registry)
    raced = expanded.withColumn("Race", resolve_race(F.coalesce(F.col("RaceByCWT"), F.col("RaceByTag"))))
    return raced.select(*EXPANSION_COLUMNS)


def report_race_group() -> Column:
    """Winter, Spring or Not_SpringWinter; a missing race stays missing (and leaves the means)."""
    race = F.col("Race")
    return (
        F.when(race == "Winter", F.lit("Winter"))
        .when(race == "Spring", F.lit("Spring"))
        .when(race.isNotNull(), F.lit("Not_SpringWinter"))
    )


def _origin_rows(group: Column, unknown_groups: tuple, last_year: int) -> Column:
    """Array of (Origin, Count) structs per aggregated group row."""
    t, m, e = F.col("_T"), F.col("_M"), F.col("_E")
    unmarked_cap = F.when(t.isNotNull(), F.least(e, (t - m).cast("double")).cast("long"))
    wild = F.greatest(t - m - unmarked_cap, F.lit(0).cast("long"))
    era = in_set(group, unknown_groups) & (F.col("FieldYear") <= last_year)

    def row(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("Origin"), value.cast("long").alias("Count"))

    zero = F.lit(0).cast("long")
    three = F.array(row(C.MARKED_TOTAL, m), row(C.UNMARKED_TOTAL, unmarked_cap), row(C.WILD, wild))
    four = F.array(
        row(C.MARKED_TOTAL, m),
        row(C.UNKNOWN, F.when(era, t - m).otherwise(zero)),
        row(C.UNMARKED_TOTAL, F.when(era, zero).otherwise(unmarked_cap)),
        row(C.WILD, F.when(era, zero).otherwise(wild)),
    )
    return F.when(in_set(group, unknown_groups), four).otherwise(three)


def allocate_origins(
    expansion: DataFrame, keys: tuple[str, ...], group_col: str, profile: C.Profile
) -> DataFrame:
    """Per group: total T, marked M and rounded expected unmarked E, split into origin rows.

    Unmarked hatchery = min(E, T - M), wild = max(T - M - unmarked, 0); groups of the
    profile's unknown era also get an Unknown row, which through the era's last
    field year holds every unmarked fish.
    """
    totals = expansion.groupBy(*keys).agg(
        all_present_sum("SumOfCatchCount").alias("_T"),
        F.sum("Marked_Count").alias("_M"),
        F.bround(F.sum("Unmarked_Count_per_tagcode"), 0).alias("_E"),
    )
    origins = _origin_rows(F.col(group_col), profile.unknown_era_groups, profile.unknown_era_last_year)
    return totals.select(*keys, F.col("_T").alias("_total"), F.explode(origins).alias("_o")).select(
        *keys, "_total", "_o.Origin", "_o.Count"
    )


def chinook_origin_counts(expansion: DataFrame, profile: C.Profile = C.REPORT) -> DataFrame:
    """Report profile: Chinook per sample and race group split by origin."""
    grouped = expansion.withColumn("CustomRaceGroup", report_race_group())
    out = allocate_origins(grouped, ("SampleID", "FieldYear", "OrganismCode", "CustomRaceGroup"),
                           "CustomRaceGroup", profile)
    return out.withColumnRenamed("_total", "Total_CHN").select(*CHINOOK_COUNT_COLUMNS)


def index_expansion(clean_index: DataFrame, registry: DataFrame, effort: DataFrame) -> DataFrame:
    """Index profile: Chinook catch rows of the effort's samples with race and tag expansion.

    Marks are normalized here, after summing. A missing merged race falls back to
    Unknown for marked fish and to the length race otherwise; an empty race is kept
    as is and matches no race group.
    """
    marked = F.when(in_set("MarkCode", C.UNMARKED_MARKS), F.lit("None")).otherwise(F.lit("Marked"))
    chn = (
        clean_index.filter(F.col("OrganismCode") == C.CHINOOK)
        .join(effort.select("SampleID", "FieldYear"), "SampleID")
        .withColumn("MarkCode", marked)
    )
    expanded = expand_tags(chn, registry)
    r = F.coalesce(F.col("RaceByCWT"), F.col("RaceByTag"))
    race = F.when(r.isNotNull(), r).when(F.col("MarkCode") == "Marked", F.lit(C.UNKNOWN)).otherwise(
        F.col("RaceByLength"))
    return expanded.withColumn("Race", race).select(*EXPANSION_COLUMNS)


def index_origin_counts(expansion: DataFrame, profile: C.Profile = C.INDEX) -> DataFrame:
    """Index profile: Chinook per sample for Winter, Spring, LateFall and Fall, split by origin."""
    kept = expansion.filter(in_set("Race", C.INDEX_RACES))
    out = allocate_origins(kept, ("SampleID", "FieldYear", "Race"), "Race", profile)
    return out.withColumnRenamed("_total", "Total_CHN").select(*INDEX_COUNT_COLUMNS)


def steelhead_origin_counts(clean: DataFrame, effort: DataFrame) -> DataFrame:
    """Steelhead per sample as Marked_Count and Wild rows.

    A cell that sums a missing count is 0; the sample total is missing if any count is.
    Marks are normalized here (``none``, ``None`` or missing mean unmarked), which is
    a no-op for report-profile catch.
    """
    rbt = clean.filter(F.col("OrganismCode") == C.STEELHEAD).join(
        effort.select("SampleID", "FieldYear"), "SampleID"
    )
    marked = ~in_set("MarkCode", C.UNMARKED_MARKS + (None,))
    n = F.col("SumOfCatchCount")

    def cell(select: Column) -> Column:
        has_null = F.max(F.when(select & n.isNull(), F.lit(1)).otherwise(F.lit(0))) > 0
        return F.when(has_null, F.lit(0)).otherwise(F.coalesce(F.sum(F.when(select, n)), F.lit(0))).cast("long")

    totals = rbt.groupBy("SampleID", "FieldYear", "OrganismCode").agg(
        all_present_sum(n).alias("Total_RBT"),
        cell(marked).alias("_marked"),
        cell(~marked).alias("_wild"),
    )
    rows = F.array(
        F.struct(F.lit(C.MARKED_COUNT).alias("Origin"), F.col("_marked").alias("Count")),
        F.struct(F.lit(C.WILD).alias("Origin"), F.col("_wild").alias("Count")),
    )
    return totals.select("SampleID", "FieldYear", "OrganismCode", "Total_RBT", F.explode(rows).alias("_o")).select(
        *STEELHEAD_COUNT_COLUMNS[:4], "_o.Origin", "_o.Count"
    )


def conservation_failures(counts: DataFrame, keys: tuple[str, ...], total_col: str) -> DataFrame:
    """Groups whose origin counts do not add up to their total (or where either is missing)."""
    sums = counts.groupBy(*keys).agg(
        all_present_sum("Count").alias("origin_sum"), F.max(total_col).alias("total"),
        F.count(F.col(total_col)).alias("_has_total"),
    )
    return sums.filter(
        F.col("origin_sum").isNull() | (F.col("_has_total") == 0) | (F.col("origin_sum") != F.col("total"))
    ).drop("_has_total")
