"""Origin allocation on hand-worked samples.

Sample 1: a tag spread over two catch rows is expanded once per row; sample 2:
expected unmarked fish of 2.5 round half to even; sample 3: a release with no
marked fish has an infinite ratio, so every unmarked fish of the group is
hatchery; sample 4: before field year 2008 and before the tag cutover, marked
rows are replaced by corrected rows and unmarked fish are of unknown origin.
"""

from __future__ import annotations

import math

import pytest
from survey_tables import STATIONS, correction, fish, release, sample, write_survey

from smolt.plans import queries as q


@pytest.fixture(scope="module")
def tables(spark, scratch):
    return write_survey(
        spark,
        f"{scratch}/origin_rules",
        survey_stations=STATIONS,
        net_samples=[
            sample(1, "2020-03-10"),
            sample(2, "2020-03-11"),
            sample(3, "2020-03-12"),
            sample(4, "2005-03-10"),
        ],
        fish_catch=[
            fish(1, 1, mark="AdClipped", tag="000111", race_tag="Fall", count=2, stage="S1"),
            fish(2, 1, mark="AdClipped", tag="000111", race_tag="Fall", count=1, stage="S2"),
            fish(3, 1, count=10),
            fish(4, 2, mark="AdClipped", tag="000222", race_tag="Winter", race_length="Winter", count=2),
            fish(5, 2, race_length="Winter", count=5),
            fish(6, 3, mark="AdClipped", tag="000333", race_tag="Fall", count=1),
            fish(7, 3, count=4),
            fish(8, 4, mark="AdClipped", tag="000111", race_tag="Fall", count=5),
            fish(9, 4, count=6),
        ],
        corrected_tags=[correction(4, tag="000111", count=3)],
        hatchery_releases=[
            release("000111", "3", marked=100.0, unmarked=150.0),
            release("000222", "4", marked=4.0, unmarked=5.0),
            release("000333", "3", marked=0.0, unmarked=50.0),
            release("000444", "3", marked=0.0, unmarked=0.0),
        ],
    )


def _counts(df):
    return {(r["SampleID"], r["Origin"]): (r["Count"], r["Total_CHN"], r["CustomRaceGroup"]) for r in df.collect()}


def test_registry_ratios(spark, tables):
    reg = {r["TagCode"]: r for r in q.release_registry(spark, tables).collect()}
    assert reg["000111"]["RatioUnmarkedvsMarked"] == 1.5
    assert reg["000111"]["RaceByCWT"] == "Fall" and reg["000222"]["RaceByCWT"] == "Winter"
    assert reg["000333"]["RatioUnmarkedvsMarked"] == math.inf
    assert math.isnan(reg["000444"]["RatioUnmarkedvsMarked"])
    # Empty slots have a missing mark, which counts as both unmarked and unknown (here with 0 fish).
    assert reg["000111"]["Unknown"] == 0.0 and reg["000111"]["Totalcount"] == 250.0


def test_repeated_tag_rows_are_expanded_per_row(spark, tables):
    exp = q.chinook_trawl_expansion(spark, tables).filter("SampleID = 1 AND MarkCode = 'Marked'").collect()
    assert sorted(r["Marked_Count_per_tagcode"] for r in exp) == [3, 3]
    assert sorted(r["Unmarked_Count_per_tagcode"] for r in exp) == [4.5, 4.5]
    c = _counts(q.chinook_trawl_origin_counts(spark, tables))
    assert c[(1, "Marked_Total")] == (3, 13, "Not_SpringWinter")
    assert c[(1, "Unmarked_Total")][0] == 9
    assert c[(1, "Wild")][0] == 1
    assert c[(1, "Unknown")][0] == 0


def test_half_to_even_rounding_in_winter_group(spark, tables):
    c = _counts(q.chinook_trawl_origin_counts(spark, tables))
    assert c[(2, "Marked_Total")] == (2, 7, "Winter")
    assert c[(2, "Unmarked_Total")][0] == 2
    assert c[(2, "Wild")][0] == 3
    assert (2, "Unknown") not in c


def test_infinite_ratio_makes_all_unmarked_fish_hatchery(spark, tables):
    c = _counts(q.chinook_trawl_origin_counts(spark, tables))
    assert c[(3, "Unmarked_Total")][0] == 4
    assert c[(3, "Wild")][0] == 0


def test_early_years_use_corrections_and_unknown_origin(spark, tables):
    spliced = q.splice_corrections(spark, tables).filter("SampleID = 4").collect()
    assert sorted(r["Count"] for r in spliced) == [3, 6]
    c = _counts(q.chinook_trawl_origin_counts(spark, tables))
    assert c[(4, "Marked_Total")] == (3, 9, "Not_SpringWinter")
    assert c[(4, "Unknown")][0] == 6
    assert c[(4, "Unmarked_Total")][0] == 0 and c[(4, "Wild")][0] == 0


def test_origins_add_up(spark, tables):
    assert q.conservation_check(spark, tables).count() == 0


def test_zero_fill_crosses_every_sample_with_every_category(spark, tables):
    cpue = q.chinook_trawl_sample_cpue(spark, tables)
    groups = {r[0] for r in cpue.select("CustomRaceGroup").distinct().collect()}
    origins = {r[0] for r in cpue.select("Origin").distinct().collect()}
    assert groups == {"Winter", "Not_SpringWinter"}
    assert origins == {"Marked_Total", "Unmarked_Total", "Wild", "Unknown"}
    assert cpue.count() == 4 * len(groups) * len(origins)
    winter_unknown = cpue.filter("CustomRaceGroup = 'Winter' AND Origin = 'Unknown'").collect()
    assert all(r["Count"] == 0 and r["CPUE"] == 0.0 for r in winter_unknown)


def test_repeated_release_rows_repeat_catch_rows(spark, scratch):
    """A code listed twice in the registry repeats each catch row, and each copy counts in the tag total."""
    folder = write_survey(
        spark,
        f"{scratch}/repeated_release",
        survey_stations=STATIONS,
        net_samples=[sample(1, "2020-03-10")],
        fish_catch=[
            fish(1, 1, mark="AdClipped", tag="000111", race_tag="Fall", count=2),
            fish(2, 1, count=30),
        ],
        hatchery_releases=[release("000111", "3", marked=100.0, unmarked=150.0)] * 2,
    )
    exp = q.chinook_trawl_expansion(spark, folder).filter("MarkCode = 'Marked'").collect()
    assert [r["Marked_Count_per_tagcode"] for r in exp] == [4, 4]
    assert [r["Unmarked_Count_per_tagcode"] for r in exp] == [6.0, 6.0]
    c = _counts(q.chinook_trawl_origin_counts(spark, folder))
    assert c[(1, "Marked_Total")] == (4, 34, "Not_SpringWinter")
    assert c[(1, "Unmarked_Total")][0] == 12 and c[(1, "Wild")][0] == 18
