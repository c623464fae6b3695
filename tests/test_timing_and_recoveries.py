"""Hand-worked cases of row numbers, run timing and recoveries of releases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from survey_tables import release

from smolt import schemas
from smolt.functions import parse_release_date
from smolt.operators.gates import gate_passage
from smolt.operators.ordering import numbered
from smolt.operators.recoveries import length_race_accuracy, release_recoveries
from smolt.operators.timing import delta_transit, passage_timing

CLEAN = "SampleID long, OrganismCode string, MarkCode string, TagCode string, RaceByLength string, SumOfCatchCount long"
TRAWL = "SampleID long, SampleDate date, FieldYear int, description string, StationCode string, Volume double"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture
def small_partitions(spark):
    """Partitions stay apart that adaptive execution would join for their small size."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_are_numbered_across_ranges(spark, small_partitions):
    """One sample has half of all rows; it is spread over several ranges and the numbers still have no gaps."""
    rng = random.Random(1)
    texts = [None, "", " ", "A", "a", "É", "é", "b"]
    rows = list({(rng.choice([7, 7, 7, rng.randrange(40), None]), rng.choice(texts), rng.choice([None, 1.5, -2.0, float(i)]))
                 for i in range(3000)})
    df = spark.createDataFrame(rows, "id long, code string, size double").repartition(5)
    found = numbered(df, ["id", "code", "size"])
    key = lambda r: tuple((v is None, v.encode() if isinstance(v, str) else v or 0) for v in r)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == sorted(rows, key=key)
    assert sorted(r.Position for r in found.collect()) == list(range(1, len(rows) + 1))
    of_hot = found.filter("id = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(of_hot) > 1 and max(r["count"] for r in of_hot) < 0.6 * len(rows)
    assert numbered(df.limit(0), ["id"]).collect() == []


def test_release_date_forms(spark):
    texts = ["2019-03-01", "3/1/2019", "20190301", "2019-3-1", "2019-02-30", "20191301", "13/1/2019", "", None, "1 Mar 2019"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_release_date("t")).collect()] == [day("2019-03-01")] * 3 + [None] * 7


def test_every_release_code_has_a_row(spark):
    rows = [release("01", "3", 100.0), release("01", "3", 100.0), release("01", "3", 50.0), release("02", "3", 10.0),
            release("02*1", "3", 10.0), release("03", "3", 0.0), release("04", "3", 10.0)]
    rows[3] = ("02", "3", "bad", *rows[3][3:])
    catch = [(1, "CHN", "Marked", "01", None, 2), (2, "CHN", "Marked", "01", None, 1), (2, "CHN", "None", "01", None, 9),
             (2, "RBT", "Marked", "01", None, 9), (3, "CHN", "Marked", "02", None, 4), (1, "CHN", "Marked", "03", None, 5),
             (1, "CHN", "Marked", "04", None, None), (9, "CHN", "Marked", "04", None, 1), (1, "CHN", "Marked", "05", None, 1)]
    valid = spark.createDataFrame([(1, day("2019-01-05")), (2, day("2018-12-30")), (3, day("2020-01-01"))], "SampleID long, SampleDate date")
    found = release_recoveries(spark.createDataFrame(rows, schemas.RELEASES), spark.createDataFrame(catch, CLEAN), valid)
    released = day("2019-01-01")
    assert sorted(map(tuple, found.collect())) == [
        ("01", 150.0, released, 3, day("2018-12-30"), day("2019-01-05"), -2, 0.02),
        ("02", 10.0, None, 4, day("2020-01-01"), day("2020-01-01"), None, 0.4),
        ("02*1", 10.0, released, 0, None, None, None, 0.0),
        ("03", 0.0, released, 5, day("2019-01-05"), day("2019-01-05"), 4, None),
        ("04", 10.0, released, 0, None, None, None, 0.0),
    ]


def test_passage_dates(spark):
    """Ten days with a rate of 1 each, one of them from two stations; a year without fish; a share reached exactly."""
    tows, fish = [], []
    for i in range(10):
        date = day("2019-03-01") + dt.timedelta(days=i)
        tows.append((i, date, 2019, "Site", "S1", 2000.0))
        fish.append((i, "CHN_Fall", 2000 if i else 4000))
    # On the first day a second station caught nothing, so the site's rate is half of the first's.
    tows += [(20, day("2019-03-01"), 2019, "Site", "S2", 2000.0), (21, day("2019-06-01"), 2019, "Site", "S1", 2000.0),
             (30, day("2020-03-01"), 2020, "Site", "S1", 2000.0)]
    species = spark.createDataFrame([("CHN_Fall",), ("RBT",)], "Species string")
    found = passage_timing(spark.createDataFrame(tows, TRAWL), spark.createDataFrame(fish, "SampleID long, Species string, Count long"), species)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (2019, "Site", "CHN_Fall", 11, day("2019-03-01"), day("2019-03-05"), day("2019-03-09")),
        (2019, "Site", "RBT", 11, None, None, None), (2020, "Site", "CHN_Fall", 1, None, None, None), (2020, "Site", "RBT", 1, None, None, None)]


def test_transit_from_each_entrance(spark):
    sites = {1: "Sherwood Harbor", 2: "Sherwood Harbor", 3: "Mossdale", 4: "Chipps Island", 5: "Chipps Island", 6: "Elsewhere"}
    trawl = [(i, day(f"2019-03-{10 + i}"), 2019, site, "S", 2000.0) for i, site in sites.items()]
    fish = [(1, "a", 3), (2, "a", 3), (3, "a", 1), (4, "a", 1), (5, "a", 2), (1, "b", 5), (6, "b", 5), (4, "c", 1)]
    found = delta_transit(spark.createDataFrame(fish, "SampleID long, TagCode string, fish long"), spark.createDataFrame(trawl, TRAWL))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 2019, "Mossdale", 1, 3, day("2019-03-13"), day("2019-03-15"), 2),
        ("a", 2019, "Sherwood Harbor", 6, 3, day("2019-03-11"), day("2019-03-15"), 4)]


def test_races_by_length_of_known_runs(spark):
    rows = [release("01", "3"), release("01", None), release("02", "3"), release("03", "1"), release("03", "4"), release("04", "4")]
    catch = [(1, "CHN", "Marked", "01", "Fall", 6), (2, "CHN", "None", "02", "Fall", None), (2, "CHN", "Marked", "02", None, 2),
             (1, "CHN", "Marked", "03", "Fall", 9), (1, "RBT", "Marked", "01", "Fall", 9), (1, "CHN", "Marked", "04", "Winter", None)]
    found = length_race_accuracy(spark.createDataFrame(rows, schemas.RELEASES), spark.createDataFrame(catch, CLEAN))
    assert sorted(map(tuple, found.collect()), key=str) == [("Fall", "Fall", 6, 0.75), ("Fall", None, 2, 0.25), ("Winter", "Winter", 0, None)]


def test_rates_by_state_of_the_gate(spark):
    """A day logged twice alike counts once; days logged both ways or not at all are left out."""
    log = [("3/1/2019", "open"), ("3/1/2019", "open"), ("3/2/2019", "closed"), ("3/2/2019", "Closed"), ("3/3/2019", "open"),
           ("3/3/2019", "closed"), ("03/04/2020", "open"), ("bad", "open"), (None, "open"), ("4/1/2019", None)]
    dates = {1: "2019-03-01", 2: "2019-03-01", 3: "2019-03-02", 4: "2019-03-03", 5: "2020-03-04", 6: "2019-04-01", 7: "2019-03-01"}
    samples = [(i, day(date), "Site", "S2" if i == 2 else "S1", 0.0 if i == 7 else 10.0) for i, date in dates.items()]
    fish = [(1, "RBT", 40), (3, "RBT", 10), (4, "RBT", 90), (7, "RBT", 5)]
    found = gate_passage(
        spark.createDataFrame(samples, "SampleID long, SampleDate date, Location string, StationCode string, Volume double"),
        spark.createDataFrame(fish, "SampleID long, Species string, Count long"),
        spark.createDataFrame([("RBT",), ("CHN_Fall",)], "Species string"), spark.createDataFrame(log, schemas.GATE_LOG))
    assert sorted(map(tuple, found.collect())) == [("Site", "CHN_Fall", "Mar", 2, 1, 0.0, 0.0), ("Site", "RBT", "Mar", 2, 1, 1.0, 1.0)]
