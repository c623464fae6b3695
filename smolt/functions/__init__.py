"""Column-level helpers shared by the operators."""

from smolt.functions.columns import (
    all_present_sum,
    field_year,
    hour_of_day,
    ieee_divide,
    in_set,
    lookup,
    month_abbrev,
    parse_iso_date,
    parse_mdy,
    parse_release_date,
    strip_tag_suffix,
    typed,
)

__all__ = [
    "all_present_sum",
    "field_year",
    "hour_of_day",
    "ieee_divide",
    "in_set",
    "lookup",
    "month_abbrev",
    "parse_iso_date",
    "parse_mdy",
    "parse_release_date",
    "strip_tag_suffix",
    "typed",
]
