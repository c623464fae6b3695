"""Survey settings: dates, code lists, gear constants and the two processing profiles.

The report profile produces the ten annual report tables; the index profile
produces the annual abundance index. They share one code path and differ only in
the settings below.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Field years run from 1 August to 31 July and are named for the year they end in.
FIELD_YEAR_START_MONTH = 8

# Three-letter month names in field-year order (August first).
FIELD_YEAR_MONTHS = ("Aug", "Sep", "Oct", "Nov", "Dec", "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul")

# Sampling methods kept as valid effort: Kodiak trawl, midwater trawl, beach seine.
VALID_METHODS = ("KDTR", "MWTR", "SEIN")
# Gear condition codes that mean the gear fished properly.
GOOD_GEAR_CONDITIONS = ("1", "2")
# Debris codes that keep a sample; None stands for a missing value.
ACCEPTED_DEBRIS = ("N", None)

# Trawl volume: flowmeter revolutions x net-mouth factor x metres per revolution.
FLOWMETER_METRES_PER_REV = 0.026873
MWTR_CHIPPS_FACTOR = 18.58
KDTR_FACTOR = 12.54
MWTR_SHERWOOD_FACTOR = 5.08

CHIPPS = "Chipps Island"
SHERWOOD = "Sherwood Harbor"
MOSSDALE = "Mossdale"

# (method, site) pairs that make up the trawl strata.
TRAWL_STRATA = (("MWTR", CHIPPS), ("MWTR", SHERWOOD), ("KDTR", SHERWOOD), ("KDTR", MOSSDALE))

# Accepted trawl volumes, both bounds exclusive (m3).
TRAWL_VOLUME_RANGE = (1000.0, 50000.0)
# Longest seine haul kept (m).
MAX_SEINE_LENGTH = 15.0
# Seine stations left out of seine CPUE: LI001E, LI001W, ... LI011E, LI011W.
EXCLUDED_SEINE_STATIONS = tuple(f"LI{n:03d}{side}" for n in range(1, 12) for side in ("E", "W"))

CHINOOK = "CHN"
STEELHEAD = "RBT"
SALMONIDS = (CHINOOK, STEELHEAD)

# Mark codes kept in the cleaned catch (exact spellings).
ACCEPTED_MARKS = ("Adclipped", "AdClipped", "none", "None", "Plvc", "PlvcLft + Ad")
# Mark codes that mean an unmarked fish.
UNMARKED_MARKS = ("none", "None")
# Tags of gear-efficiency trial fish, removed from the catch.
GEAR_TRIAL_TAGS = (
    "YeSd(86)", "YeSd(77)", "YeSd(76)2", "YeSd(76)1",
    "ReSd(86)", "ReSd(77)2", "ReSd(77)1", "ReSd(76)2", "ReSd(76)1",
)
# Spellings of "no tag" that become a missing tag code (a single space is one; the empty string is not).
NO_TAG_SPELLINGS = (" ", "n/a", "LT", "NT", "NR", "None", "none", "NoTag", "DT", "LF")
# Value standing for "not raced" in the report profile, kept apart from a missing value.
NOT_RACED = "NA_string"

# Report profile race recodes: accepted spelling -> race.
TAG_RACE_SPELLINGS = {
    "fall": "Fall", "Fall": "Fall",
    "Hybrid": "Hybrid",
    "LateFall": "LateFall",
    "spring": "Spring", "Spring": "Spring",
    "winter": "Winter", "Winter": "Winter",
}
LENGTH_RACES = ("Fall", "LateFall", "Spring", "Winter")
ADULT = "Adult"
# Spellings that mean "not raced".
NOT_RACED_SPELLINGS = ("Not Raced", "n/p", "", None)

# Hatchery release run codes -> race.
RUN_CODES = {
    "1": "Spring", "2": "Summer", "3": "Fall", "4": "Winter",
    "5": "Hybrid", "6": "Landlocked", "7": "LateFall", "8": "LateFall",
}
# Four-digit release mark codes: 0000 unclipped; 0009, 9000, 9009 unknown; others clipped.
UNCLIPPED_MARK = "0000"
UNKNOWN_MARKS = ("0009", "9000", "9009")
# (mark column, count column) slots of a release row.
RELEASE_SLOTS = (
    ("cwt_1st_mark", "cwt_1st_mark_count"),
    ("cwt_2nd_mark", "cwt_2nd_mark_count"),
    ("non_cwt_1st_mark", "non_cwt_1st_mark_count"),
    ("non_cwt_2nd_mark", "non_cwt_2nd_mark_count"),
)
RELEASE_TEXT_COLUMNS = ("tag_code_or_release_id",) + tuple(m for m, _ in RELEASE_SLOTS)

# Origin names as they appear in count tables.
MARKED_TOTAL = "Marked_Total"
UNMARKED_TOTAL = "Unmarked_Total"
WILD = "Wild"
UNKNOWN = "Unknown"
MARKED_COUNT = "Marked_Count"

# Display labels of origins (figure and combined tables).
ORIGIN_LABELS = {
    "Marked_Total": "Marked Hatchery",
    "Marked_Count": "Marked Hatchery",
    "Unmarked_Total": "Unmarked Hatchery",
    "Wild": "Wild",
    "Unknown": "Unknown",
}
# Index table origin names.
INDEX_ORIGIN_NAMES = {
    "Marked_Total": "MarkedHatchery",
    "Marked_Count": "MarkedHatchery",
    "Unmarked_Total": "UnmarkedHatchery",
    "Wild": "Wild",
    "Unknown": "Unknown",
}

# Locations in display order: (location, label, area). A line break precedes each parenthesis.
LOCATIONS = (
    ("region_1", "Lower Sacramento Seine\n(Region 1)", "Sac"),
    ("region_7", "Delta Entrance Seine\n(Region 7)", "Sac"),
    ("Sherwood Harbor", "Delta Entrance Trawl\n(Sherwood Harbor)", "Sac"),
    ("region_5", "Delta Entrance Seine\n(Region 5)", "SJ"),
    ("Mossdale", "Delta Entrance Trawl\n(Mossdale)", "SJ"),
    ("region_2", "North Delta Seine\n(Region 2)", "Delta"),
    ("region_3", "Central Delta Seine\n(Region 3)", "Delta"),
    ("region_4", "South Delta Seine\n(Region 4)", "Delta"),
    ("Chipps Island", "Delta Exit Trawl\n(Chipps Island)", "Chipps_Bay"),
    ("region_6", "Bay Seine\n(Region 6)", "Chipps_Bay"),
)
# Species panels of the figures, in order.
SPECIES_PANELS = ("CHN_Winter", "CHN_Spring", "CHN_Not_SpringWinter", "RBT")
MONTHLY_AREAS = ("Sac", "SJ", "Delta", "Chipps_Bay")
ANNUAL_AREAS = ("Delta", "Chipps_Bay")
# Panels left out of an area's monthly figure.
AREA_EXCLUDED_PANELS = {"SJ": ("CHN_Winter",)}


@dataclass(frozen=True)
class Profile:
    """Rules that differ between the annual report and the annual index."""

    name: str
    # Race groups whose early years are "unknown origin" (marked fish only are known).
    unknown_era_groups: tuple[str | None, ...]
    # Last field year of the unknown-origin era.
    unknown_era_last_year: int = 2007
    # Trawl sites published.
    trawl_sites: tuple[str, ...] = (CHIPPS, SHERWOOD, MOSSDALE)


REPORT = Profile(name="report", unknown_era_groups=("Spring", "Not_SpringWinter", None))
INDEX = Profile(name="index", unknown_era_groups=("Fall",), trawl_sites=(CHIPPS, SHERWOOD))

# Race groups of the index, each a separate series.
INDEX_RACES = ("Winter", "Spring", "LateFall", "Fall")


@dataclass(frozen=True)
class SurveyConfig:
    """Dates and parameters of one run."""

    report_year: int = 2024
    window_start: dt.date = dt.date(1999, 8, 1)
    # Tagged catch on or before this date is taken from the corrected tag table.
    cutover: dt.date = dt.date(2014, 5, 12)
    # Number of field years in the length tables, ending with the report year.
    length_years: int = 5
    length_site: str = CHIPPS
    # Steelhead lengths are kept below this bound (mm).
    max_steelhead_length: float = 350.0
    # Fish per this many m3 in published rates.
    rate_volume: float = 10000.0
    # Allowed difference of fish totals around the correction splice.
    reconcile_tolerance: int = 50
    # Width of fork-length bins (mm).
    length_bin_width: float = 10.0

    @property
    def window_end(self) -> dt.date:
        return dt.date(self.report_year, 7, 31)

    @property
    def length_field_years(self) -> tuple[int, ...]:
        return tuple(range(self.report_year - self.length_years + 1, self.report_year + 1))

    def for_year(self, year: int) -> "SurveyConfig":
        return replace(self, report_year=year)


DEFAULT = SurveyConfig()
