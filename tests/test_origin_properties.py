"""Origin counts on random hand-built catches: never negative, and they add up to each group's total."""

from __future__ import annotations

import random

import pytest
from survey_tables import STATIONS, fish, release, sample, write_survey

from smolt.plans import queries as q

MARKS = ("None", "none", "AdClipped", "Adclipped", "Plvc")
RACES = ("Fall", "fall", "Spring", "Winter", "LateFall", "Hybrid", "n/p", "Not Raced", "")


@pytest.mark.parametrize("seed", [11, 12])
def test_origins_are_non_negative_and_conserve_totals(spark, scratch, seed):
    rnd = random.Random(seed)
    dates = ["2005-03-10", "2009-04-02", "2016-01-20", "2021-02-11", "2023-11-05"]
    samples = [sample(i, rnd.choice(dates), station=rnd.choice(["CI101N", "SH201W"])) for i in range(1, 25)]
    tags = [None, None, "000111", "000222", "000333", "000444"]
    catch = [
        fish(c, rnd.randint(1, 24), mark=rnd.choice(MARKS), tag=rnd.choice(tags), race_tag=rnd.choice(RACES),
             race_length=rnd.choice(("Fall", "Spring", "Winter", "LateFall", "n/p")), count=rnd.randint(0, 7),
             stage=rnd.choice(("S1", "S2")))
        for c in range(1, 200)
    ]
    releases = [
        release("000111", "3", marked=100.0, unmarked=150.0),
        release("000222", "4", marked=4.0, unmarked=5.0),
        release("000333", "1", marked=0.0, unmarked=50.0),
        release("000333", "1", marked=0.0, unmarked=50.0),
        release("000444", "7", marked=0.0, unmarked=0.0),
    ]
    folder = write_survey(spark, f"{scratch}/origin_properties_{seed}", survey_stations=STATIONS,
                          net_samples=samples, fish_catch=catch, hatchery_releases=releases)
    for counts, total in ((q.chinook_trawl_origin_counts(spark, folder), "Total_CHN"),
                          (q.index_origin_counts(spark, folder), "Total_CHN")):
        rows = counts.collect()
        assert rows
        assert all(r["Count"] >= 0 for r in rows)
        group = [c for c in counts.columns if c not in ("Origin", "Count")]
        sums: dict[tuple, int] = {}
        for r in rows:
            key = tuple(r[c] for c in group)
            sums[key] = sums.get(key, 0) + r["Count"]
        assert all(sums[key] == key[group.index(total)] for key in sums)
    assert q.conservation_check(spark, folder).count() == 0
    assert q.index_conservation_check(spark, folder).count() == 0
