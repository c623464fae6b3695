"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import duckdb

SURVEY_TABLES = (
    "net_samples", "survey_stations", "fish_catch", "corrected_tags", "tag_reads", "hatchery_releases", "gate_log",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each survey table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for t in SURVEY_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(v):
    """Python value of a cell; dates and timestamps compare as dates."""
    if hasattr(v, "hour") and hasattr(v, "date"):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a Spark DataFrame (nulls stay None, NaN stays NaN)."""
    return df.columns, [tuple(_plain(v) for v in r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in r) for r in cur.fetchall()]


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            if math.isnan(v):
                key.append((1, "nan"))
            else:
                key.append((2, f"{v:.6g}" if abs(v) < 1e300 else repr(v)))
        else:
            key.append((3, repr(v)))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def mismatches(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
               rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between two (columns, rows) results as multisets of rows (empty when they agree)."""
    (acols, arows), (ecols, erows) = actual, expected
    if list(acols) != list(ecols):
        return [f"columns differ: {list(acols)} != {list(ecols)}"]
    a = sorted(arows, key=_sort_key)
    e = sorted(erows, key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} != {len(e)}")
        sa, se = set(map(_sort_key, a)), set(map(_sort_key, e))
        problems += [f"only in actual: {r}" for r in a if _sort_key(r) not in se][:show]
        problems += [f"only in expected: {r}" for r in e if _sort_key(r) not in sa][:show]
        return problems
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            problems.append(f"row differs: {ra} != {re_}")
            if len(problems) >= show:
                break
    return problems
