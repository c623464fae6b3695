"""Catch records: splice in corrected tag history, clean codes and sum per sample.

Report profile: salmon catch of valid samples, where tagged rows up to the
cutover date are replaced by the corrected tag table, then mark, tag and race
spellings are normalized and counts summed per sample and code combination.

Index profile: salmon catch joined to complete tag decodings, with catch and
read races merged, summed the same way (marks stay as recorded).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import all_present_sum, in_set, lookup
from smolt.operators.joins import is_small, spread_join

ROW_COLUMNS = (
    "SampleID", "OrganismCode", "MarkCode", "StageCode", "TagCode", "RaceByTag", "RaceByLength", "ForkLength", "Count",
)
CODE_COLUMNS = ("MarkCode", "TagCode", "RaceByTag", "RaceByLength")
CATCH_KEYS = ("SampleID", "OrganismCode", "MarkCode", "StageCode", "TagCode", "RaceByTag", "RaceByLength")
LENGTH_KEYS = CATCH_KEYS + ("ForkLength",)
TAG_READ_COLUMNS = (
    "CatchID", "SampleID", "OrganismCode", "MarkCode", "StageCode", "TagCode", "RaceByTag", "ReadRace",
    "RaceByLength", "ForkLength", "Count",
)

# Most ids without a sample that are broadcast to every task (about 30 bytes each).
MAX_BROADCAST_ORPHANS = 2_000_000


def salmon(catch: DataFrame) -> DataFrame:
    """Chinook and steelhead rows (exact codes)."""
    return catch.filter(in_set("OrganismCode", C.SALMONIDS))


def sample_cutover_flags(valid: DataFrame, cutover: dt.date) -> DataFrame:
    """(SampleID, _pre): whether each valid sample is dated on or before the cutover."""
    return valid.select("SampleID", (F.col("SampleDate") <= F.lit(cutover)).alias("_pre"))


def splice_corrections(
    catch: DataFrame, corrected: DataFrame, valid: DataFrame, cutover: dt.date
) -> DataFrame:
    """Salmon catch of valid samples with pre-cutover tagged rows replaced by corrected rows.

    Up to the cutover only unmarked rows (mark exactly ``none`` or ``None``) are
    kept from the catch, and every corrected row of a valid pre-cutover sample is
    added with ``Count = CWTCount``. After the cutover the catch is kept as is.
    This is a filter and a union, not an upsert: nothing is matched by key. The rows
    of a sample are spread over several tasks, as one tow can hold a tenth of them.
    """
    flags = sample_cutover_flags(valid, cutover)
    kept = (
        spread_join(salmon(catch), flags, "SampleID", ["CatchID"])
        .filter(~F.col("_pre") | in_set("MarkCode", C.UNMARKED_MARKS))
        .select(*ROW_COLUMNS)
    )
    replacements = (
        corrected.withColumnRenamed("CWTCount", "Count")
        .select(*ROW_COLUMNS)
        .join(flags.filter(F.col("_pre")), "SampleID", "left_semi")
    )
    return kept.unionByName(replacements)


def spliced_code_counts(catch: DataFrame, corrected: DataFrame, valid: DataFrame, cutover: dt.date) -> DataFrame:
    """Rows of ``splice_corrections`` per combination of codes, as ``rows``; a combination can appear several times.

    Catch rows are counted per sample before they meet the sample table, so a sample
    with very many of them reaches the join as a few rows.
    """
    flags = sample_cutover_flags(valid, cutover)
    n_rows = F.count(F.lit(1)).alias("rows")
    kept = (
        salmon(catch).groupBy("SampleID", *CODE_COLUMNS).agg(n_rows)
        .join(flags, "SampleID")
        .filter(~F.col("_pre") | in_set("MarkCode", C.UNMARKED_MARKS))
    )
    replacements = corrected.groupBy("SampleID", *CODE_COLUMNS).agg(n_rows).join(
        flags.filter(F.col("_pre")), "SampleID", "left_semi")
    return kept.select(*CODE_COLUMNS, "rows").unionByName(replacements.select(*CODE_COLUMNS, "rows"))


def keep_accepted_fish() -> Column:
    """Accepted mark spellings (a missing mark drops) and no gear-trial tag (a missing tag stays)."""
    return in_set("MarkCode", C.ACCEPTED_MARKS) & ~in_set("TagCode", C.GEAR_TRIAL_TAGS)


def normalize_mark(c: str = "MarkCode") -> Column:
    """``none``, ``None`` or missing become ``None``; every other mark is ``Marked``."""
    return F.when(in_set(c, C.UNMARKED_MARKS + (None,)), F.lit("None")).otherwise(F.lit("Marked"))


def normalize_tag(c: str = "TagCode") -> Column:
    """The "no tag" spellings become null; everything else, the empty string included, is kept."""
    return F.when(~in_set(c, C.NO_TAG_SPELLINGS), F.col(c))


def report_tag_race(c: str = "RaceByTag") -> Column:
    """Accepted spellings to a race, "not raced" spellings to ``NA_string``, anything else to null."""
    return F.coalesce(
        lookup(c, C.TAG_RACE_SPELLINGS),
        F.when(in_set(c, C.NOT_RACED_SPELLINGS), F.lit(C.NOT_RACED)),
    )


def report_length_race(c: str = "RaceByLength") -> Column:
    return (
        F.when(in_set(c, C.LENGTH_RACES + (C.ADULT,)), F.col(c))
        .when(in_set(c, C.NOT_RACED_SPELLINGS), F.lit(C.NOT_RACED))
    )


def clean_report_rows(spliced: DataFrame) -> DataFrame:
    """Row-wise report-profile cleaning: drop trial and adult fish, normalize codes."""
    return (
        spliced.filter(keep_accepted_fish() & ~F.col("RaceByLength").eqNullSafe(C.ADULT))
        .withColumns(
            {
                "MarkCode": normalize_mark(),
                "TagCode": normalize_tag(),
                "RaceByTag": report_tag_race(),
                "RaceByLength": report_length_race(),
            }
        )
    )


def sum_catch(rows: DataFrame, keys: tuple[str, ...] = CATCH_KEYS) -> DataFrame:
    """One row per distinct key combination (null is a value); the sum is null if any count is."""
    return rows.groupBy(*keys).agg(all_present_sum("Count").alias("SumOfCatchCount"))


def partial_sums(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per key: sum of the present counts, number of present counts and number of rows.

    The three parts add up across any split of the rows, so partial sums of
    separate inputs (or of separate stream batches) merge exactly with
    ``merge_partial_sums``.
    """
    return rows.groupBy(*keys).agg(
        F.sum("Count").alias("_sum"), F.count("Count").alias("_present"), F.count(F.lit(1)).alias("_rows")
    )


def summed_count() -> Column:
    """``SumOfCatchCount`` of a partial sum; null when any count was missing."""
    return F.when(F.col("_present") == F.col("_rows"), F.col("_sum")).alias("SumOfCatchCount")


def merge_partial_sums(partials: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Final ``SumOfCatchCount`` per key from partial sums; null when any count was missing."""
    merged = partials.groupBy(*keys).agg(
        F.sum("_sum").alias("_sum"), F.sum("_present").alias("_present"), F.sum("_rows").alias("_rows")
    )
    return merged.select(*keys, summed_count())


def sampled_partials(catch: DataFrame, valid: DataFrame, keys: tuple[str, ...] = LENGTH_KEYS) -> DataFrame:
    """Partial sums of the cleaned catch of valid samples per ``keys``, as recorded, with each sample's ``SampleDate``.

    The catch is cleaned and summed per sample and code combination *before* it meets the
    sample table. That uses map-side partial aggregation, so a tow holding a large share of
    all catch rows reaches the join on ``SampleID`` as a handful of rows instead of one huge
    partition. The result lies in partitions by ``SampleID``, so sums and joins by sample
    that follow need no shuffle.
    """
    sums = partial_sums(clean_report_rows(salmon(catch).select(*ROW_COLUMNS)), keys)
    return sums.repartition("SampleID").join(valid.select("SampleID", "SampleDate"), "SampleID")


def corrected_partials(corrected: DataFrame, valid: DataFrame, cutover: dt.date, keys: tuple[str, ...]) -> DataFrame:
    """Partial sums per ``keys`` of the cleaned corrected rows of valid samples up to the cutover."""
    rows = (
        corrected.withColumnRenamed("CWTCount", "Count")
        .select(*ROW_COLUMNS)
        .repartition("SampleID")
        .join(sample_cutover_flags(valid, cutover).filter(F.col("_pre")), "SampleID", "left_semi")
    )
    return partial_sums(clean_report_rows(rows), keys)


def cleaned_partials(
    catch: DataFrame, corrected: DataFrame, valid: DataFrame, cutover: dt.date, keys: tuple[str, ...] = LENGTH_KEYS
) -> DataFrame:
    """Partial sums of the report-profile cleaned catch per ``keys``, splice rule applied.

    Equals ``partial_sums(clean_report_rows(splice_corrections(...)), keys)``: cleaning is
    row-wise and the splice rule only needs the sample's date and the normalized mark
    (``None`` exactly when the recorded mark is ``none`` or ``None``), so the order does
    not change the result.
    """
    kept = sampled_partials(catch, valid, keys).filter((F.col("SampleDate") > F.lit(cutover)) | (F.col("MarkCode") == "None"))
    return kept.drop("SampleDate").unionByName(corrected_partials(corrected, valid, cutover, keys))


def splice_sums(sampled: DataFrame, corrected: DataFrame, valid: DataFrame, cutover: dt.date) -> DataFrame:
    """The cleaned catch summed per ``CATCH_KEYS`` from ``sampled_partials`` by those keys, for any cutover date.

    Only sums up to the cutover can meet corrected rows of the same key; later ones are taken as they are.
    """
    early = F.col("SampleDate") <= F.lit(cutover)
    unmarked = sampled.filter(early & (F.col("MarkCode") == "None")).drop("SampleDate")
    merged = merge_partial_sums(unmarked.unionByName(corrected_partials(corrected, valid, cutover, CATCH_KEYS)), CATCH_KEYS)
    return sampled.filter(~early).select(*CATCH_KEYS, summed_count()).unionByName(merged)


def clean_catch(spliced: DataFrame) -> DataFrame:
    """Report-profile cleaned catch summed per sample and code combination."""
    return sum_catch(clean_report_rows(spliced), CATCH_KEYS)


def length_frequency(spliced: DataFrame) -> DataFrame:
    """As clean_catch, with fork length as an eighth key."""
    return sum_catch(clean_report_rows(spliced), LENGTH_KEYS)


def complete_reads(reads: DataFrame) -> DataFrame:
    return reads.filter(F.col("TagCode").isNotNull() & F.col("RaceByTag").isNotNull())


def catch_with_tag_reads(catch: DataFrame, reads: DataFrame) -> DataFrame:
    """Salmon catch rows, once per complete tag read of the row (or once with no read).

    The catch row's own tag wins over the read's; both race columns are kept. A row
    with two reads appears twice with its full count, as the decodings are recorded.
    """
    r = complete_reads(reads).select(
        "CatchID", F.col("TagCode").alias("_read_tag"), F.col("RaceByTag").alias("ReadRace")
    )
    return (
        salmon(catch)
        .join(r, "CatchID", "left")
        .withColumn("TagCode", F.coalesce(F.col("TagCode"), F.col("_read_tag")))
        .select(*TAG_READ_COLUMNS)
    )


def index_tag_race(tag: str = "RaceByTag", read: str = "ReadRace") -> Column:
    """Merged tag race of the index: the first rule that holds.

    Fall, Hybrid (read only), LateFall, Spring, Winter; lower-case spellings count
    only from the catch row; a read of ``Not Raced`` with catch ``n/p`` gives the
    empty string; anything else is null.
    """
    t, r = F.col(tag), F.col(read)

    def said(race: str, tag_spellings: tuple[str, ...]) -> Column:
        return F.coalesce(r == race, F.lit(False)) | in_set(t, tag_spellings)

    return (
        F.when(said("Fall", ("fall", "Fall")), F.lit("Fall"))
        .when(F.coalesce(r == "Hybrid", F.lit(False)), F.lit("Hybrid"))
        .when(said("LateFall", ("LateFall",)), F.lit("LateFall"))
        .when(said("Spring", ("spring", "Spring")), F.lit("Spring"))
        .when(said("Winter", ("winter", "Winter")), F.lit("Winter"))
        .when(F.coalesce((r == "Not Raced") & (t == "n/p"), F.lit(False)), F.lit(""))
    )


def clean_index_rows(joined: DataFrame) -> DataFrame:
    """Row-wise index-profile cleaning; marks are left as recorded."""
    return (
        joined.filter(keep_accepted_fish() & ~F.col("RaceByLength").eqNullSafe(C.ADULT))
        .withColumns(
            {
                "TagCode": normalize_tag(),
                "RaceByTag": index_tag_race(),
                "RaceByLength": F.when(in_set("RaceByLength", C.LENGTH_RACES), F.col("RaceByLength")),
            }
        )
    )


def clean_catch_index(joined: DataFrame) -> DataFrame:
    """Index-profile cleaned catch summed per sample and code combination."""
    return sum_catch(clean_index_rows(joined), CATCH_KEYS)


def orphan_catch_rows(catch: DataFrame, samples: DataFrame) -> DataFrame:
    """Catch rows whose SampleID matches no net sample of any date.

    Ids are compared first, each once, so a sample with a large part of all rows counts
    as one there. The rows of the ids that are left are then picked from the catch.
    """
    orphans = catch.select("SampleID").distinct().join(samples.select("SampleID"), "SampleID", "left_anti")
    if is_small(orphans, MAX_BROADCAST_ORPHANS):
        found = catch.join(F.broadcast(orphans), "SampleID", "left_semi")
    else:
        found = spread_join(catch, orphans, "SampleID", ["CatchID"])
    # A missing id matches no sample, and no id in the join above.
    return found.select(*catch.columns).unionByName(catch.filter(F.col("SampleID").isNull()))


def catch_key_range(catch: DataFrame, window_samples: DataFrame) -> DataFrame:
    """Catch rows whose SampleID lies between the least and greatest SampleID of the window.

    A deliberate superset used to bound a database read: it keeps rows of samples
    outside the window whose ids fall in range. The bounds are scalar subqueries,
    computed once; the catch is only filtered, never joined or shuffled.
    """
    lo = window_samples.select(F.min("SampleID")).scalar()
    hi = window_samples.select(F.max("SampleID")).scalar()
    return catch.filter(F.col("SampleID").between(lo, hi))
