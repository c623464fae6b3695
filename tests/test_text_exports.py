"""Reading survey tables from text exports. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from survey_tables import STATIONS, fish, release, sample, write_survey

from smolt import schemas
from smolt.plans import jobs
from smolt.plans import queries as q
from smolt.sources import read_text_export

HEADER = ",".join(f.name for f in schemas.CATCH)


def _read(spark, tmp_path, text: str, schema=schemas.CATCH, name="part-0.csv"):
    (tmp_path / name).write_bytes(text.encode())
    return [tuple(r) for r in read_text_export(spark, str(tmp_path), schema).collect()]


def test_text_is_kept_as_written(spark, tmp_path):
    odd = ["012345", " padded ", "line\nbreak", "a\r\nb", "a, b", 'say "tag"', "", "back\\slash", "Étang", "None"]
    quoted = ["\"" + t.replace('"', '""') + "\"" for t in odd]
    lines = [f"{i},7,CHN,None,NA,{t},NA,NA,55.5,1" for i, t in enumerate(quoted)]
    rows = _read(spark, tmp_path, HEADER + "\n" + "\n".join(lines) + "\n")
    assert [r[5] for r in sorted(rows)] == odd and all(r[4] is None for r in rows)


@pytest.mark.parametrize("text, whole, real", [
    ("12", 12, 12.0), ("12.0", 12, 12.0), (" 7 ", 7, 7.0), ("1e3", 1000, 1000.0), ("12.5", None, 12.5), ("n/a", None, None),
    ("NA", None, None), ("", None, None), ("1,5", None, None), ("12 fish", None, None), ("0x10", None, None), ("5d", None, None),
    ("9007199254740993", 9007199254740993, 9007199254740992.0), ("99999999999999999999", None, 1e20), ("-3", -3, -3.0),
])
def test_bad_numbers_are_null_and_rows_stay(spark, tmp_path, text, whole, real):
    (row,) = _read(spark, tmp_path, f'{HEADER}\n1,7,CHN,None,NA,NA,NA,NA,"{text}","{text}"\n')
    assert row[0] == 1 and row[8] == real and row[9] == whole


def test_dates(spark, tmp_path):
    header = ",".join(f.name for f in schemas.SAMPLES)
    texts = ["2020-02-29", "2021-02-29", "NA", "3/1/2020", "2020-3-1"]
    body = "".join(f"{i},{t},10:00:00,CI101N,MWTR,1,N,5000.0,n/a,n/a,n/a\n" for i, t in enumerate(texts))
    rows = _read(spark, tmp_path, f"{header}\n{body}", schemas.SAMPLES)
    assert [r[1] for r in sorted(rows, key=lambda r: r[0])] == [dt.date(2020, 2, 29), None, None, None, None]


def test_columns_are_found_by_name_and_must_be_there(spark, tmp_path):
    assert _read(spark, tmp_path, "RegionCode,station_code,extra,description\n2,A1,x,Beach\n", schemas.STATIONS) == [("A1", "Beach", 2)]
    with pytest.raises(Exception, match="RegionCode"):
        _read(spark, tmp_path, "station_code,description\nA1,Beach\n", schemas.STATIONS)


def test_report_from_exports(spark, tmp_path):
    """A report on exports written by hand equals that on the same typed tables."""
    samples = [sample(1, "2020-03-01"), sample(2, "2020-03-02"), sample(3, "2020-04-01", station="SH201W")]
    catch = [fish(1, 1, tag="012345", mark="AdClipped", count=3), fish(2, 2, count=2), fish(3, 3, organism="RBT", count=None)]
    releases = [release("012345", "3", marked=10.0, unmarked=30.0)]
    typed = write_survey(spark, f"{tmp_path}/typed", net_samples=samples, survey_stations=STATIONS, fish_catch=catch,
                         hatchery_releases=releases)
    tables = {"net_samples": samples, "survey_stations": STATIONS, "fish_catch": catch, "hatchery_releases": releases,
              "corrected_tags": []}
    for name, rows in tables.items():
        lines = [",".join(f.name for f in schemas.INPUTS[name])]
        lines += [",".join("NA" if v is None else str(v) for v in r) for r in rows]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    found = jobs.export_report_job(spark, str(tmp_path), out_root=f"{tmp_path}/out")
    expected = q.combined_annual_report(spark, typed)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and found.count() > 0
