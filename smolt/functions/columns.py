"""Column expressions with the survey's missing-value and arithmetic rules.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smolt.config import FIELD_YEAR_START_MONTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_set(c: Column | str, values: Iterable[object]) -> Column:
    """Membership that is never null: a missing value matches only if None is listed.

    Spark's IN yields null for a null input (and NOT IN then drops the row); survey
    rules treat membership as a plain true/false test that is safe to negate.
    """
    values = list(values)
    present = [v for v in values if v is not None]
    has_none = len(present) != len(values)
    c = _col(c)
    test = c.isin(present) if present else F.lit(False)
    return F.coalesce(test, F.lit(has_none))


def ieee_divide(a: Column | str, b: Column | str) -> Column:
    """a / b with IEEE rules: x/0 is +-Infinity, 0/0 is NaN; null in, null out."""
    a = _col(a).cast("double")
    b = _col(b).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(F.isnan(a) | (a == 0), F.lit(float("nan")))
        .when(a > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def all_present_sum(c: Column | str) -> Column:
    """Aggregate: sum of c, or null when any value in the group is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def hour_of_day(c: Column | str) -> Column:
    """Hour of an H:MM:SS (or HH:MM:SS) time text; null for any other shape."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"), F.split(c, ":").getItem(0).cast("int"))


def parse_mdy(c: Column | str) -> Column:
    """Date from month/day/year text (one or two digit month and day, four digit year); null if invalid."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date(c: Column | str) -> Column:
    """Date from YYYY-MM-DD text; null for any other shape and for days that don't exist."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_release_date(c: Column | str) -> Column:
    """Date of a hatchery release, written YYYY-MM-DD, M/D/YYYY or YYYYMMDD; null if invalid."""
    c = _col(c)
    packed = F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))
    return F.coalesce(parse_iso_date(c), parse_mdy(c), packed)


def typed(c: Column | str, kind: T.DataType) -> Column:
    """A text as a value of the given type; text that can't be read as one becomes null.

    Texts are kept as written and dates are YYYY-MM-DD. Numbers may have white space
    around them, a point and an exponent; a whole number may be written as 12.0.
    """
    c = _col(c)
    if isinstance(kind, T.StringType):
        return c
    if isinstance(kind, T.DateType):
        return parse_iso_date(c)
    number = c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(number | c.isin("NaN", "Infinity", "-Infinity"), c.try_cast(kind))
    value = F.when(number, c.try_cast("double"))
    # Beyond 2^53 a double no longer tells whole numbers apart, so only plain digits are read there.
    whole = F.when((value == F.floor(value)) & (F.abs(value) <= 2.0**53), value.cast("decimal(38,0)").try_cast(kind))
    return F.coalesce(F.when(number, c.try_cast(kind)), whole)


def field_year(d: Column | str) -> Column:
    """Field year of a date: the calendar year, plus one from August to December."""
    d = _col(d)
    return (F.year(d) + (F.month(d) >= FIELD_YEAR_START_MONTH).cast("int")).cast("int")


def month_abbrev(d: Column | str) -> Column:
    """Three-letter English month name of a date."""
    return F.date_format(_col(d), "MMM")


def lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Dictionary lookup; an unknown or missing key gives null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def strip_tag_suffix(c: Column | str) -> Column:
    """Text before the last '*' of a re-used release code."""
    return F.regexp_replace(_col(c), r"\*[^*]*$", "")
