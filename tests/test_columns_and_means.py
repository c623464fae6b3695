"""Column helpers and the nested means, against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import field_year, hour_of_day, ieee_divide, in_set, parse_mdy
from smolt.operators import lengths as L
from smolt.operators import rates as R
from smolt.operators.compare import compare_averaging


def test_in_set_is_never_null(spark):
    df = spark.createDataFrame([("N",), (None,), ("Y",)], "v string")
    got = df.select(in_set("v", ("N", None)).alias("a"), in_set("v", ("N",)).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(True, True), (True, False), (False, False)]


def test_ieee_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(ieee_divide("a", "b")).collect()]
    assert got[0] == math.inf and math.isnan(got[1]) and got[2] == -math.inf and got[3] == 1.5 and got[4] is None


def test_hour_of_day_accepts_only_h_mm_ss(spark):
    # Made-up time texts, including the malformed shapes found in field sheets.
    texts = ["6:00:00", "18:59:59", "05:59:59", "10:30", "1030", "12:00:00 PM", "", None, "junk", "7:5:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(hour_of_day("t")).collect()] == [6, 18, 5] + [None] * 7


def test_parse_mdy_and_field_year(spark):
    df = spark.createDataFrame([("8/1/2023",), ("12/31/1999",), ("2/30/2020",), ("1/1/20",), (None,)], "d string")
    got = df.select(parse_mdy("d").alias("d")).select("d", field_year("d").alias("fy")).collect()
    assert [r.fy for r in got] == [2024, 2000, None, None, None]


def _random_effort_and_counts(spark, seed: int):
    rnd = random.Random(seed)
    effort, counts = [], []
    for sid in range(60):
        volume = rnd.choice([0.0, 0.0, 1.5, 2.0, 7.25, 1200.0])
        station = rnd.choice(["A", "B", "C"])
        day = rnd.choice([1, 2, 9])
        month = rnd.choice(["Jan", "Feb"])
        effort.append((sid, volume, 2020, month, day, "site", station))
        for origin in ("Wild", "Marked_Count"):
            n = rnd.choice([0, 0, 1, 3, None])
            if n != 0 or rnd.random() < 0.3:
                counts.append((sid, origin, n))
    e = spark.createDataFrame(
        effort, "SampleID long, Volume double, FieldYear int, MONTH string, DAY int, description string, "
                "StationCode string")
    c = spark.createDataFrame(counts, "SampleID long, Origin string, Count long")
    return e, c


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sparse_nested_means_equal_the_dense_grid(spark, seed):
    effort, counts = _random_effort_and_counts(spark, seed)
    domain = spark.createDataFrame([("Wild",), ("Marked_Count",)], "Origin string")
    for levels in (R.TRAWL_LEVELS, (("FieldYear", "MONTH", "description", "StationCode"),
                                    ("FieldYear", "MONTH", "description"))):
        sparse = R.nested_means(effort, counts, domain, ["Origin"], levels)
        grid = R.sample_cpue(effort, counts, domain, ["Origin"], effort.columns)
        dense = R.dense_nested_means(grid, ["Origin"], levels)
        key = list(levels[-1]) + ["Origin"]
        a = {tuple(r[k] for k in key): r["AvgCPUE"] for r in sparse.collect()}
        b = {tuple(r[k] for k in key): r["AvgCPUE"] for r in dense.collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert (a[k] == b[k]) or math.isclose(a[k], b[k], rel_tol=1e-12), k


def test_zero_volume_gives_infinite_or_missing_cpue(spark):
    effort = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 2.0)], "SampleID long, Volume double")
    counts = spark.createDataFrame([(1, "Wild", 2)], "SampleID long, Origin string, Count long")
    domain = spark.createDataFrame([("Wild",)], "Origin string")
    got = {r.SampleID: r.CPUE for r in R.sample_cpue(effort, counts, domain, ["Origin"], ["SampleID", "Volume"])
           .collect()}
    assert got[1] == math.inf and math.isnan(got[2]) and got[3] == 0.0


def test_length_rows_expand_by_weight(spark):
    w = spark.createDataFrame(
        [(1, 2020, "None", 40.0, "S1", 3), (2, 2020, "None", 41.0, "S1", 0), (3, 2021, "Marked", 50.0, "S1", 1)],
        "SampleID long, FieldYear int, MarkCode string, ForkLength double, StageCode string, _w long")
    out = L.expand_with_counts(w, L.STEELHEAD_LENGTH_COLUMNS).collect()
    assert sorted((r.SampleID, r.N) for r in out) == [(1, 3), (1, 3), (1, 3), (3, 1)]


def test_negative_fish_count_stops_the_length_table(spark):
    df = spark.createDataFrame([(-1,), (None,), (2,)], "SumOfCatchCount long")
    with pytest.raises(Exception, match="must not be negative"):
        df.select(L.checked_weight()).collect()
    assert [r[0] for r in df.filter(F.col("SumOfCatchCount").isNull() | (F.col("SumOfCatchCount") > 0))
            .select(L.checked_weight()).collect()] == [0, 2]


def test_missing_chinook_count_stops_the_length_table(spark):
    site, year = C.DEFAULT.length_site, max(C.DEFAULT.length_field_years)
    trawl = spark.createDataFrame([(1, site, year), (2, "elsewhere", year)], "SampleID long, description string, FieldYear int")
    columns = ("SampleID long, OrganismCode string, MarkCode string, StageCode string, RaceByTag string, "
               "RaceByLength string, ForkLength double, SumOfCatchCount long")
    rows = [(1, C.CHINOOK, "None", "S", "Fall", "Fall", 40.0, 2), (2, C.CHINOOK, "None", "S", "Fall", "Fall", 41.0, None),
            (1, C.STEELHEAD, "None", "S", None, None, 200.0, None), (1, C.CHINOOK, "None", "S", "Fall", "Fall", 0.0, None)]

    def lengths(rows):
        weights = L.chinook_length_weights(spark.createDataFrame(rows, columns), trawl, C.DEFAULT)
        return L.expand_with_counts(weights, L.CHINOOK_LENGTH_COLUMNS).collect()

    assert [r.N for r in lengths(rows)] == [2, 2]
    with pytest.raises(Exception, match="must not be missing"):
        lengths([*rows, (1, C.CHINOOK, "None", "S", "Fall", "Fall", 42.0, None)])


def test_length_quantiles_against_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, 2020, "None", float(rnd.randint(30, 90)), "S1", rnd.randint(0, 4)) for i in range(300)]
    w = spark.createDataFrame(
        rows, "SampleID long, FieldYear int, MarkCode string, ForkLength double, StageCode string, _w long")
    got = L.length_quantiles(w).collect()[0]
    fish = sorted(x for r in rows for x in [r[3]] * r[5])
    n = len(fish)
    assert got.n == n
    for p, v in ((0.25, got.q25), (0.5, got.q50), (0.75, got.q75)):
        below = sum(1 for x in fish if x < v)
        at_or_below = sum(1 for x in fish if x <= v)
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_averagings_are_compared_for_each_race_group(spark):
    """August: mean of 2, 4 and 9 is 5, of the weeks' means 3 and 9 is 6. September has one haul, so both are 1."""
    effort = spark.createDataFrame(
        [(1, 1.0, 2020, "Aug", 1, 1, "A"), (2, 1.0, 2020, "Aug", 2, 1, "A"), (3, 1.0, 2020, "Aug", 8, 1, "A"),
         (4, 1.0, 2020, "Sep", 1, 1, "A")],
        "SampleID long, Volume double, FieldYear int, MONTH string, DAY int, RegionCode int, StationCode string")
    counts = spark.createDataFrame(
        [(i, "Fall", "Wild", n) for i, n in ((1, 2), (2, 4), (3, 9), (4, 1))],
        "SampleID long, CustomRaceGroup string, Origin string, Count long")
    domain = spark.createDataFrame([("Fall", "Wild"), ("Winter", "Wild")], "CustomRaceGroup string, Origin string")
    rows = {r.CustomRaceGroup: r for r in compare_averaging(effort, counts, domain).collect()}
    assert rows.keys() == {"Fall", "Winter"} and rows["Fall"].points == rows["Winter"].points == 2
    assert math.isclose(rows["Fall"].slope, 0.8) and math.isclose(rows["Fall"].intercept, 0.2)
    assert math.isclose(rows["Fall"].r_squared, 1.0)
