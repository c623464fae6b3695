"""Writes small hand-built survey tables with the declared schemas."""

from __future__ import annotations

import datetime as dt

from smolt import schemas


def write_survey(spark, folder: str, **tables) -> str:
    """Every survey table under ``folder``: the given rows, or an empty table."""
    for name, schema in schemas.INPUTS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def sample(sid, date, station="CI101N", method="MWTR", time="10:00:00", gear="1", debris="N", flow=5000.0,
           length=None, width=None, depth=None):
    return (sid, dt.date.fromisoformat(date), time, station, method, gear, debris, flow, length, width, depth)


def fish(cid, sid, mark="None", tag=None, race_tag="n/p", race_length="Fall", count=1, organism="CHN",
         stage="S1", length=None):
    return (cid, sid, organism, mark, stage, tag, race_tag, race_length, length, count)


def correction(sid, mark="AdClipped", tag=None, race_tag="Fall", race_length="Fall", count=1, organism="CHN",
               stage="S1", length=None):
    return (sid, organism, mark, stage, tag, race_tag, race_length, length, count)


def release(code, run, marked=0.0, unmarked=0.0, unmarked_mark="0000"):
    """A release with one clipped (5000) slot and one unclipped slot; the other two slots empty."""
    return (code, run, "2019-01-01", "5000", marked, None, None, unmarked_mark, unmarked, None, None)


STATIONS = [
    ("CI101N", "Chipps Island", None),
    ("SH201W", "Sherwood Harbor", None),
    ("SR001E", "Beach One", 2),
    ("SR002E", "Beach Two", 2),
]
