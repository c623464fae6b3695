"""DuckDB statements of the named queries, used to cross-check the Spark plans.

Each constant is one SQL statement over the survey tables registered as views
under their storage names (``net_samples``, ``fish_catch``, ...). They are
written in the literal form of each rule: dense sample x category grids, nested
``avg`` at every level, window sums for the per-tag expansion. The Spark plans
compute the same results in forms that shuffle less (see ``operators.rates``),
so agreement between the two checks those rewrites as well.

Settings are those of ``smolt.config.DEFAULT``: report year 2024, sample window
1999-08-01 to 2024-07-31, tag cutover 2014-05-12.
"""

from __future__ import annotations

from smolt import config as C


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


REPORT_YEAR = C.DEFAULT.report_year
_START = C.DEFAULT.window_start.isoformat()
_END = C.DEFAULT.window_end.isoformat()
_CUTOVER = C.DEFAULT.cutover.isoformat()
_LENGTH_FIRST_YEAR = C.DEFAULT.length_field_years[0]

_ACCEPTED_MARKS = _quoted(C.ACCEPTED_MARKS)
_TRIAL_TAGS = _quoted(C.GEAR_TRIAL_TAGS)
_NO_TAGS = _quoted(C.NO_TAG_SPELLINGS)
_EXCLUDED_SEINE = _quoted(C.EXCLUDED_SEINE_STATIONS)

# ---------------------------------------------------------------------------
# Shared building blocks (common table expressions).
# ---------------------------------------------------------------------------

EFFORT_CTES = f"""
stations AS (
  SELECT DISTINCT station_code, description, RegionCode FROM survey_stations
),
window_samples AS (
  SELECT * FROM net_samples WHERE SampleDate BETWEEN DATE '{_START}' AND DATE '{_END}'
),
valid_samples AS (
  SELECT DISTINCT
    s.SampleID, s.SampleDate, s.StationCode, st.description, st.RegionCode, s.MethodCode,
    CASE
      WHEN s.MethodCode = 'MWTR' AND st.description = 'Chipps Island'
        THEN s.FlowmeterDifference * 18.58::DOUBLE * 0.026873::DOUBLE
      WHEN s.MethodCode = 'KDTR' THEN s.FlowmeterDifference * 12.54::DOUBLE * 0.026873::DOUBLE
      WHEN s.MethodCode = 'MWTR' AND st.description = 'Sherwood Harbor'
        THEN s.FlowmeterDifference * 5.08::DOUBLE * 0.026873::DOUBLE
      WHEN s.MethodCode = 'SEIN' THEN s.SeineLength * s.SeineWidth * s.SeineDepth / 2
    END AS Volume,
    s.SeineLength, s.SeineWidth, s.SeineDepth,
    CAST(year(s.SampleDate) + CASE WHEN month(s.SampleDate) >= 8 THEN 1 ELSE 0 END AS INTEGER) AS FieldYear,
    strftime(s.SampleDate, '%b') AS MONTH,
    CAST(day(s.SampleDate) AS INTEGER) AS DAY
  FROM window_samples s
  LEFT JOIN stations st ON s.StationCode = st.station_code
  WHERE regexp_full_match(s.SampleTime, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND CAST(split_part(s.SampleTime, ':', 1) AS INTEGER) BETWEEN 6 AND 18
    AND s.MethodCode IN ('KDTR', 'MWTR', 'SEIN')
    AND s.GearConditionCode IN ('1', '2')
    AND (s.FlowDebris = 'N' OR s.FlowDebris IS NULL)
),
trawl_strata AS (
  SELECT * FROM valid_samples
  WHERE (MethodCode = 'MWTR' AND description IN ('Chipps Island', 'Sherwood Harbor'))
     OR (MethodCode = 'KDTR' AND description IN ('Sherwood Harbor', 'Mossdale'))
),
trawl_effort AS (
  SELECT SampleID, SampleDate, StationCode, description, RegionCode, MethodCode, Volume, FieldYear, MONTH, DAY
  FROM trawl_strata WHERE Volume > 1000 AND Volume < 50000
),
volume_outliers AS (
  SELECT SampleID, SampleDate, StationCode, description, MethodCode, Volume, FieldYear, MONTH, DAY
  FROM trawl_strata WHERE NOT coalesce(Volume > 1000 AND Volume < 50000, FALSE)
),
seine_effort AS (
  SELECT * FROM valid_samples
  WHERE MethodCode = 'SEIN' AND SeineLength <= 15 AND Volume IS NOT NULL AND RegionCode IS NOT NULL
    AND (StationCode IS NULL OR StationCode NOT IN ({_EXCLUDED_SEINE}))
)"""

CATCH_CTES = f"""
spliced AS (
  SELECT c.SampleID, c.OrganismCode, c.MarkCode, c.StageCode, c.TagCode, c.RaceByTag, c.RaceByLength,
         c.ForkLength, c.Count
  FROM fish_catch c JOIN valid_samples v ON c.SampleID = v.SampleID
  WHERE c.OrganismCode IN ('CHN', 'RBT')
    AND (v.SampleDate > DATE '{_CUTOVER}' OR c.MarkCode IN ('none', 'None'))
  UNION ALL
  SELECT t.SampleID, t.OrganismCode, t.MarkCode, t.StageCode, t.TagCode, t.RaceByTag, t.RaceByLength,
         t.ForkLength, t.CWTCount AS Count
  FROM corrected_tags t
  WHERE t.SampleID IN (SELECT SampleID FROM valid_samples WHERE SampleDate <= DATE '{_CUTOVER}')
),
clean_rows AS (
  SELECT SampleID, OrganismCode,
    CASE WHEN MarkCode IN ('none', 'None') THEN 'None' ELSE 'Marked' END AS MarkCode,
    StageCode,
    CASE WHEN TagCode IN ({_NO_TAGS}) THEN NULL ELSE TagCode END AS TagCode,
    CASE
      WHEN RaceByTag IN ('fall', 'Fall') THEN 'Fall'
      WHEN RaceByTag IN ('spring', 'Spring') THEN 'Spring'
      WHEN RaceByTag IN ('winter', 'Winter') THEN 'Winter'
      WHEN RaceByTag IN ('Hybrid', 'LateFall') THEN RaceByTag
      WHEN RaceByTag IS NULL OR RaceByTag IN ('Not Raced', 'n/p', '') THEN 'NA_string'
    END AS RaceByTag,
    CASE
      WHEN RaceByLength IN ('Fall', 'LateFall', 'Spring', 'Winter') THEN RaceByLength
      WHEN RaceByLength IS NULL OR RaceByLength IN ('Not Raced', 'n/p', '') THEN 'NA_string'
    END AS RaceByLength,
    ForkLength, Count
  FROM spliced
  WHERE MarkCode IN ({_ACCEPTED_MARKS})
    AND (TagCode IS NULL OR TagCode NOT IN ({_TRIAL_TAGS}))
    AND (RaceByLength IS NULL OR RaceByLength <> 'Adult')
),
clean_catch AS (
  SELECT SampleID, OrganismCode, MarkCode, StageCode, TagCode, RaceByTag, RaceByLength,
    CAST(CASE WHEN count(Count) = count(*) THEN sum(Count) END AS BIGINT) AS SumOfCatchCount
  FROM clean_rows
  GROUP BY SampleID, OrganismCode, MarkCode, StageCode, TagCode, RaceByTag, RaceByLength
),
length_frequency AS (
  SELECT SampleID, OrganismCode, MarkCode, StageCode, TagCode, RaceByTag, RaceByLength, ForkLength,
    CAST(CASE WHEN count(Count) = count(*) THEN sum(Count) END AS BIGINT) AS SumOfCatchCount
  FROM clean_rows
  GROUP BY SampleID, OrganismCode, MarkCode, StageCode, TagCode, RaceByTag, RaceByLength, ForkLength
),
catch_with_tag_reads AS (
  SELECT c.CatchID, c.SampleID, c.OrganismCode, c.MarkCode, c.StageCode,
         coalesce(c.TagCode, r.TagCode) AS TagCode, c.RaceByTag, r.RaceByTag AS ReadRace,
         c.RaceByLength, c.ForkLength, c.Count
  FROM fish_catch c
  LEFT JOIN (SELECT * FROM tag_reads WHERE TagCode IS NOT NULL AND RaceByTag IS NOT NULL) r
    ON c.CatchID = r.CatchID
  WHERE c.OrganismCode IN ('CHN', 'RBT')
),
clean_index_rows AS (
  SELECT SampleID, OrganismCode, MarkCode, StageCode,
    CASE WHEN TagCode IN ({_NO_TAGS}) THEN NULL ELSE TagCode END AS TagCode,
    CASE
      WHEN ReadRace = 'Fall' OR RaceByTag IN ('fall', 'Fall') THEN 'Fall'
      WHEN ReadRace = 'Hybrid' THEN 'Hybrid'
      WHEN ReadRace = 'LateFall' OR RaceByTag = 'LateFall' THEN 'LateFall'
      WHEN ReadRace = 'Spring' OR RaceByTag IN ('spring', 'Spring') THEN 'Spring'
      WHEN ReadRace = 'Winter' OR RaceByTag IN ('winter', 'Winter') THEN 'Winter'
      WHEN ReadRace = 'Not Raced' AND RaceByTag = 'n/p' THEN ''
    END AS RaceByTag,
    CASE WHEN RaceByLength IN ('Fall', 'LateFall', 'Spring', 'Winter') THEN RaceByLength END AS RaceByLength,
    Count
  FROM catch_with_tag_reads
  WHERE MarkCode IN ({_ACCEPTED_MARKS})
    AND (TagCode IS NULL OR TagCode NOT IN ({_TRIAL_TAGS}))
    AND (RaceByLength IS NULL OR RaceByLength <> 'Adult')
),
clean_catch_index AS (
  SELECT SampleID, OrganismCode, MarkCode, StageCode, TagCode, RaceByTag, RaceByLength,
    CAST(CASE WHEN count(Count) = count(*) THEN sum(Count) END AS BIGINT) AS SumOfCatchCount
  FROM clean_index_rows
  GROUP BY SampleID, OrganismCode, MarkCode, StageCode, TagCode, RaceByTag, RaceByLength
)"""


def _slot_sum(pick: str) -> str:
    slots = [
        f"CASE WHEN {pick.format(m=m)} THEN coalesce({n}, 0) ELSE 0 END" for m, n in C.RELEASE_SLOTS
    ]
    return "0.0::DOUBLE + " + " + ".join(slots)


RELEASE_CTES = f"""
release_counts AS (
  SELECT tag_code_or_release_id AS TagCode,
    CASE run WHEN '1' THEN 'Spring' WHEN '2' THEN 'Summer' WHEN '3' THEN 'Fall' WHEN '4' THEN 'Winter'
             WHEN '5' THEN 'Hybrid' WHEN '6' THEN 'Landlocked' WHEN '7' THEN 'LateFall'
             WHEN '8' THEN 'LateFall' END AS RaceByCWT,
    first_release_date,
    {_slot_sum("{m} IS NOT NULL AND {m} NOT IN ('0000', '0009', '9000', '9009')")} AS MarkedCount,
    {_slot_sum("({m} IS NULL OR {m} = '0000')")} AS UnmarkedCount,
    {_slot_sum("({m} IS NULL OR {m} IN ('0009', '9000', '9009'))")} AS Unknown,
    {_slot_sum("TRUE")} AS Totalcount
  FROM hatchery_releases
),
release_registry AS (
  SELECT *, CAST(UnmarkedCount AS DOUBLE) / MarkedCount AS RatioUnmarkedvsMarked FROM release_counts
)"""


def _expansion(name: str, clean: str, effort: str, index_profile: bool) -> str:
    """Per catch row of ``effort`` samples: race, ratio and per-tag expansion."""
    if index_profile:
        mark = "CASE WHEN c.MarkCode IN ('none', 'None') THEN 'None' ELSE 'Marked' END"
        race = """CASE WHEN R IS NOT NULL THEN R WHEN MarkCode = 'Marked' THEN 'Unknown'
                     ELSE RaceByLength END"""
    else:
        mark = "c.MarkCode"
        race = """CASE WHEN R = 'NA_string' AND MarkCode = 'Marked' THEN 'Unknown'
                     WHEN R = 'NA_string' AND MarkCode = 'None' THEN RaceByLength
                     WHEN R <> 'NA_string' THEN R END"""
    return f"""
{name}_rows AS (
  SELECT c.SampleID, e.FieldYear, c.OrganismCode, c.TagCode,
    CASE WHEN r.RatioUnmarkedvsMarked IS NULL OR isnan(r.RatioUnmarkedvsMarked) THEN 0.0::DOUBLE
         ELSE r.RatioUnmarkedvsMarked END AS Ratio,
    coalesce(r.RaceByCWT, c.RaceByTag) AS R, c.RaceByLength, {mark} AS MarkCode, c.SumOfCatchCount
  FROM {clean} c
  JOIN {effort} e ON c.SampleID = e.SampleID
  LEFT JOIN release_registry r ON c.TagCode IS NOT DISTINCT FROM r.TagCode
  WHERE c.OrganismCode = 'CHN'
),
{name}_tagged AS (
  SELECT *,
    {race} AS Race,
    CAST(coalesce(CASE WHEN MarkCode = 'Marked' THEN SumOfCatchCount END, 0) AS BIGINT) AS Marked_Count,
    CAST(coalesce(CASE WHEN MarkCode = 'Marked' AND TagCode IS NOT NULL THEN
      CASE WHEN bool_and(MarkCode = 'Marked' AND SumOfCatchCount IS NOT NULL) OVER w
           THEN sum(SumOfCatchCount) OVER w END END, 0) AS BIGINT) AS Marked_Count_per_tagcode
  FROM {name}_rows
  WINDOW w AS (PARTITION BY SampleID, OrganismCode, TagCode, Ratio)
),
{name} AS (
  SELECT SampleID, FieldYear, OrganismCode, TagCode, Ratio AS RatioUnmarkedvsMarked, Race, MarkCode,
    SumOfCatchCount, Marked_Count, Marked_Count_per_tagcode,
    CASE WHEN isnan(Ratio * Marked_Count_per_tagcode) THEN 0.0::DOUBLE
         ELSE Ratio * Marked_Count_per_tagcode END AS Unmarked_Count_per_tagcode
  FROM {name}_tagged
)"""


def _allocation(name: str, source: str, keys: str, group: str, era_groups: str) -> str:
    """Totals per group, split into origins; ``era_groups`` is a SQL test for four-origin groups."""
    return f"""
{name}_totals AS (
  SELECT {keys},
    CAST(CASE WHEN count(SumOfCatchCount) = count(*) THEN sum(SumOfCatchCount) END AS BIGINT) AS T,
    CAST(sum(Marked_Count) AS BIGINT) AS M,
    round_even(sum(Unmarked_Count_per_tagcode), 0) AS E
  FROM {source} GROUP BY {keys}
),
{name}_split AS (
  SELECT *, CAST(greatest(T - M - U, 0) AS BIGINT) AS W, ({era_groups}) AS four,
    ({era_groups}) AND FieldYear <= {C.REPORT.unknown_era_last_year} AS early
  FROM (SELECT *, CAST(CASE WHEN T IS NOT NULL THEN least(E, CAST(T - M AS DOUBLE)) END AS BIGINT) AS U
        FROM {name}_totals)
),
{name} AS (
  SELECT {keys}, T AS Total_CHN, 'Marked_Total' AS Origin, M AS Count FROM {name}_split
  UNION ALL
  SELECT {keys}, T, 'Unmarked_Total', CASE WHEN early THEN 0 ELSE U END FROM {name}_split
  UNION ALL
  SELECT {keys}, T, 'Wild', CASE WHEN early THEN 0 ELSE W END FROM {name}_split
  UNION ALL
  SELECT {keys}, T, 'Unknown', CASE WHEN early THEN T - M ELSE 0 END FROM {name}_split WHERE four
)"""


def _race_groups(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT *, CASE WHEN Race = 'Winter' THEN 'Winter' WHEN Race = 'Spring' THEN 'Spring'
                 WHEN Race IS NOT NULL THEN 'Not_SpringWinter' END AS CustomRaceGroup
  FROM {source}
)"""


def _steelhead_counts(name: str, clean: str, effort: str) -> str:
    marked = "NOT (MarkCode IS NULL OR MarkCode IN ('none', 'None'))"
    return f"""
{name}_cells AS (
  SELECT c.SampleID, e.FieldYear, 'RBT' AS OrganismCode,
    CAST(CASE WHEN count(c.SumOfCatchCount) = count(*) THEN sum(c.SumOfCatchCount) END AS BIGINT) AS Total_RBT,
    CAST(CASE WHEN count(*) FILTER (WHERE {marked} AND SumOfCatchCount IS NULL) > 0 THEN 0
              ELSE coalesce(sum(SumOfCatchCount) FILTER (WHERE {marked}), 0) END AS BIGINT) AS mk,
    CAST(CASE WHEN count(*) FILTER (WHERE NOT {marked} AND SumOfCatchCount IS NULL) > 0 THEN 0
              ELSE coalesce(sum(SumOfCatchCount) FILTER (WHERE NOT {marked}), 0) END AS BIGINT) AS wd
  FROM {clean} c JOIN {effort} e ON c.SampleID = e.SampleID
  WHERE c.OrganismCode = 'RBT'
  GROUP BY c.SampleID, e.FieldYear
),
{name} AS (
  SELECT SampleID, FieldYear, OrganismCode, Total_RBT, 'Marked_Count' AS Origin, mk AS Count FROM {name}_cells
  UNION ALL
  SELECT SampleID, FieldYear, OrganismCode, Total_RBT, 'Wild', wd FROM {name}_cells
)"""


def _origin_domain(name: str, counts: str, effort: str) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT Origin FROM {counts}
  UNION
  SELECT 'Wild' WHERE EXISTS (
    SELECT 1 FROM {effort} e WHERE NOT EXISTS (SELECT 1 FROM {counts} c WHERE c.SampleID = e.SampleID))
)"""


def _grid(name: str, effort: str, effort_cols: str, counts: str, domain: str, cats: list[str]) -> str:
    on = " AND ".join(f"c.{k} = d.{k}" for k in cats)
    return f"""
{name} AS (
  SELECT {", ".join("e." + c for c in effort_cols.split(", "))}, {", ".join("d." + k for k in cats)},
    CAST(coalesce(c.Count, 0) AS BIGINT) AS Count,
    CAST(coalesce(c.Count, 0) AS DOUBLE) / e.Volume AS CPUE
  FROM {effort} e CROSS JOIN {domain} d
  LEFT JOIN {counts} c ON c.SampleID = e.SampleID AND {on}
)"""


def _nested(name: str, source: str, levels: list[list[str]], cats: list[str]) -> str:
    """Means of means from the finest level to the last; NaN skipped, NaN and empty means dropped."""
    parts = []
    prev, value = source, "CASE WHEN isnan(CPUE) THEN NULL ELSE CPUE END"
    for i, keys in enumerate(levels):
        cols = ", ".join(keys + cats)
        parts.append(f"""
{name}_l{i} AS (
  SELECT {cols}, avg({value}) AS v FROM {prev} GROUP BY {cols}
)""")
        prev, value = f"{name}_l{i}", "v"
    cols = ", ".join(levels[-1] + cats)
    parts.append(f"""
{name} AS (
  SELECT {cols}, v AS AvgCPUE FROM {prev} WHERE v IS NOT NULL AND NOT isnan(v)
)""")
    return ",".join(parts)


_TRAWL_LEVELS = [
    ["FieldYear", "MONTH", "DAY", "description", "StationCode"],
    ["FieldYear", "MONTH", "DAY", "description"],
    ["FieldYear", "MONTH", "description"],
]
_SEINE_LEVELS = [
    ["FieldYear", "MONTH", "RegionCode", "StationCode"],
    ["FieldYear", "MONTH", "RegionCode"],
]
_TRAWL_GRID_COLS = "SampleID, FieldYear, MONTH, DAY, description, StationCode, MethodCode, Volume"
_SEINE_GRID_COLS = "SampleID, FieldYear, MONTH, RegionCode, StationCode, Volume"
_RBT_TRAWL_GRID_COLS = "SampleID, FieldYear, MONTH, DAY, description, StationCode, Volume"

ORIGIN_CTES = ",".join([
    _expansion("chinook_trawl_expansion", "clean_catch", "trawl_effort", False),
    _expansion("chinook_seine_expansion", "clean_catch", "seine_effort", False),
    _race_groups("chn_trawl_grouped", "chinook_trawl_expansion"),
    _race_groups("chn_seine_grouped", "chinook_seine_expansion"),
    _allocation("chinook_trawl_origin_counts", "chn_trawl_grouped",
                "SampleID, FieldYear, OrganismCode, CustomRaceGroup", "CustomRaceGroup",
                "CustomRaceGroup IS NULL OR CustomRaceGroup <> 'Winter'"),
    _allocation("chinook_seine_origin_counts", "chn_seine_grouped",
                "SampleID, FieldYear, OrganismCode, CustomRaceGroup", "CustomRaceGroup",
                "CustomRaceGroup IS NULL OR CustomRaceGroup <> 'Winter'"),
    _steelhead_counts("steelhead_trawl_origin_counts", "clean_catch", "trawl_effort"),
    _steelhead_counts("steelhead_seine_origin_counts", "clean_catch", "seine_effort"),
])

CPUE_CTES = ",".join([
    _origin_domain("chn_trawl_origins", "chinook_trawl_origin_counts", "trawl_effort"),
    """
chn_trawl_domain AS (
  SELECT g.CustomRaceGroup, o.Origin
  FROM (SELECT DISTINCT CustomRaceGroup FROM chinook_trawl_origin_counts WHERE CustomRaceGroup IS NOT NULL) g
  CROSS JOIN chn_trawl_origins o
)""",
    _origin_domain("chn_seine_origins", "chinook_seine_origin_counts", "seine_effort"),
    """
chn_seine_domain AS (
  SELECT g.CustomRaceGroup, o.Origin
  FROM (SELECT DISTINCT CustomRaceGroup FROM chinook_seine_origin_counts WHERE CustomRaceGroup IS NOT NULL) g
  CROSS JOIN chn_seine_origins o
)""",
    _origin_domain("rbt_trawl_domain", "steelhead_trawl_origin_counts", "trawl_effort"),
    _origin_domain("rbt_seine_domain", "steelhead_seine_origin_counts", "seine_effort"),
    _grid("chn_trawl_cpue", "trawl_effort", _TRAWL_GRID_COLS, "chinook_trawl_origin_counts", "chn_trawl_domain",
          ["CustomRaceGroup", "Origin"]),
    _grid("chn_seine_cpue", "seine_effort", _SEINE_GRID_COLS, "chinook_seine_origin_counts", "chn_seine_domain",
          ["CustomRaceGroup", "Origin"]),
    _grid("rbt_trawl_cpue", "trawl_effort", _RBT_TRAWL_GRID_COLS, "steelhead_trawl_origin_counts",
          "rbt_trawl_domain", ["Origin"]),
    _grid("rbt_seine_cpue", "seine_effort", _SEINE_GRID_COLS, "steelhead_seine_origin_counts",
          "rbt_seine_domain", ["Origin"]),
    _nested("chn_trawl_monthly_all", "chn_trawl_cpue", _TRAWL_LEVELS, ["CustomRaceGroup", "Origin"]),
    _nested("chn_seine_monthly_all", "chn_seine_cpue", _SEINE_LEVELS, ["CustomRaceGroup", "Origin"]),
    _nested("rbt_trawl_monthly_all", "rbt_trawl_cpue", _TRAWL_LEVELS, ["Origin"]),
    _nested("rbt_seine_monthly_all", "rbt_seine_cpue", _SEINE_LEVELS, ["Origin"]),
    f"""
chn_trawl_monthly_means_all AS (
  SELECT FieldYear, MONTH, description, 'CHN' AS OrganismCode, CustomRaceGroup, Origin, AvgCPUE
  FROM chn_trawl_monthly_all
),
chn_seine_monthly_means_all AS (
  SELECT FieldYear, MONTH, RegionCode, 'CHN' AS OrganismCode, CustomRaceGroup, Origin, AvgCPUE
  FROM chn_seine_monthly_all
),
rbt_trawl_monthly_means_all AS (
  SELECT FieldYear, MONTH, description, 'RBT' AS OrganismCode, Origin, AvgCPUE FROM rbt_trawl_monthly_all
),
rbt_seine_monthly_means_all AS (
  SELECT FieldYear, MONTH, RegionCode, 'RBT' AS OrganismCode, Origin, AvgCPUE FROM rbt_seine_monthly_all
),
chn_trawl_annual AS (
  SELECT FieldYear, description, OrganismCode, CustomRaceGroup, Origin, avg(AvgCPUE) AS AvgCPUE
  FROM chn_trawl_monthly_means_all GROUP BY FieldYear, description, OrganismCode, CustomRaceGroup, Origin
),
chn_seine_annual AS (
  SELECT FieldYear, RegionCode, OrganismCode, CustomRaceGroup, Origin, avg(AvgCPUE) AS AvgCPUE
  FROM chn_seine_monthly_means_all GROUP BY FieldYear, RegionCode, OrganismCode, CustomRaceGroup, Origin
),
rbt_trawl_annual AS (
  SELECT FieldYear, description, OrganismCode, Origin, avg(AvgCPUE) AS AvgCPUE
  FROM rbt_trawl_monthly_means_all GROUP BY FieldYear, description, OrganismCode, Origin
),
rbt_seine_annual AS (
  SELECT FieldYear, RegionCode, OrganismCode, Origin, avg(AvgCPUE) AS AvgCPUE
  FROM rbt_seine_monthly_means_all GROUP BY FieldYear, RegionCode, OrganismCode, Origin
),
chn_trawl_monthly AS (SELECT * FROM chn_trawl_monthly_means_all WHERE FieldYear = {REPORT_YEAR}),
chn_seine_monthly AS (SELECT * FROM chn_seine_monthly_means_all WHERE FieldYear = {REPORT_YEAR}),
rbt_trawl_monthly AS (SELECT * FROM rbt_trawl_monthly_means_all WHERE FieldYear = {REPORT_YEAR}),
rbt_seine_monthly AS (SELECT * FROM rbt_seine_monthly_means_all WHERE FieldYear = {REPORT_YEAR})""",
])

_LABELS = """
location_labels(Location, Label, Area) AS (
  VALUES
""" + ",\n".join(
    "    ('{}', '{}', '{}')".format(loc, label.replace("\n", "' || chr(10) || '"), area)
    for loc, label, area in C.LOCATIONS
) + """
),
origin_labels(Origin, OriginLabel) AS (
  VALUES ('Marked_Total', 'Marked Hatchery'), ('Marked_Count', 'Marked Hatchery'),
         ('Unmarked_Total', 'Unmarked Hatchery'), ('Wild', 'Wild'), ('Unknown', 'Unknown')
)"""


def _combined(name: str, month: bool, chn_t: str, chn_s: str, rbt_t: str, rbt_s: str) -> str:
    m = "MONTH, " if month else ""
    return f"""
{name}_stack AS (
  SELECT FieldYear, {m}description AS Location, 'CHN_' || CustomRaceGroup AS Species, Origin, AvgCPUE FROM {chn_t}
  UNION ALL
  SELECT FieldYear, {m}'region_' || CAST(RegionCode AS VARCHAR), 'CHN_' || CustomRaceGroup, Origin, AvgCPUE
  FROM {chn_s}
  UNION ALL
  SELECT FieldYear, {m}description, 'RBT', Origin, AvgCPUE FROM {rbt_t}
  UNION ALL
  SELECT FieldYear, {m}'region_' || CAST(RegionCode AS VARCHAR), 'RBT', Origin, AvgCPUE FROM {rbt_s}
),
{name} AS (
  SELECT s.FieldYear, {"s.MONTH, " if month else ""}s.Location, s.Species, s.Origin, o.OriginLabel, l.Label,
         l.Area, s.AvgCPUE
  FROM {name}_stack s
  LEFT JOIN origin_labels o ON s.Origin = o.Origin
  LEFT JOIN location_labels l ON s.Location = l.Location
)"""


REPORT_CTES = ",".join([
    _LABELS,
    _combined("combined_monthly", True, "chn_trawl_monthly", "chn_seine_monthly", "rbt_trawl_monthly",
              "rbt_seine_monthly"),
    _combined("combined_annual", False, "chn_trawl_annual", "chn_seine_annual", "rbt_trawl_annual",
              "rbt_seine_annual"),
    """
monthly_series AS (
  SELECT Area, Species, Location, Label, OriginLabel, MONTH, AvgCPUE * 10000 AS CPUE10k
  FROM combined_monthly
  WHERE Area IN ('Sac', 'SJ', 'Delta', 'Chipps_Bay')
    AND Species IN ('CHN_Winter', 'CHN_Spring', 'CHN_Not_SpringWinter', 'RBT')
    AND NOT (Area = 'SJ' AND Species = 'CHN_Winter')
),
annual_series AS (
  SELECT Area, Species, Location, Label, OriginLabel, FieldYear, AvgCPUE * 10000 AS CPUE10k
  FROM combined_annual
  WHERE Area IN ('Delta', 'Chipps_Bay')
    AND Species IN ('CHN_Winter', 'CHN_Spring', 'CHN_Not_SpringWinter', 'RBT')
)""",
])

LENGTH_CTES = f"""
chipps_samples AS (
  SELECT SampleID, FieldYear FROM trawl_effort
  WHERE description = 'Chipps Island' AND FieldYear BETWEEN {_LENGTH_FIRST_YEAR} AND {REPORT_YEAR}
),
chinook_length_rows AS (
  SELECT * FROM (
    SELECT f.SampleID, s.FieldYear,
      CASE WHEN f.RaceByTag = 'NA_string' THEN
             CASE WHEN f.MarkCode = 'Marked' THEN 'Unknown' ELSE f.RaceByLength END
           ELSE f.RaceByTag END AS Race,
      f.MarkCode, f.ForkLength, f.StageCode, f.SumOfCatchCount
    FROM length_frequency f JOIN chipps_samples s ON f.SampleID = s.SampleID
    WHERE f.OrganismCode = 'CHN' AND f.RaceByLength IN ('Fall', 'LateFall', 'Spring', 'Winter')
  )
  WHERE (Race IS NULL OR Race NOT IN ('Unknown', 'Hybrid')) AND ForkLength > 0
),
chinook_lengths AS (
  SELECT SampleID, FieldYear, Race, MarkCode, ForkLength, StageCode,
         count(*) OVER (PARTITION BY FieldYear, MarkCode) AS N
  FROM (SELECT *, unnest(range(SumOfCatchCount)) AS fish FROM chinook_length_rows)
),
steelhead_lengths AS (
  SELECT SampleID, FieldYear, MarkCode, ForkLength, StageCode,
         count(*) OVER (PARTITION BY FieldYear, MarkCode) AS N
  FROM (
    SELECT f.SampleID, s.FieldYear, f.MarkCode, f.ForkLength, f.StageCode,
           unnest(range(f.SumOfCatchCount)) AS fish
    FROM length_frequency f JOIN chipps_samples s ON f.SampleID = s.SampleID
    WHERE f.OrganismCode = 'RBT' AND f.ForkLength > 0 AND f.ForkLength < 350
  )
)"""

INDEX_CTES = ",".join([
    _expansion("index_expansion", "clean_catch_index", "trawl_effort", True),
    _allocation("index_origin_counts", "(SELECT * FROM index_expansion WHERE Race IN "
                "('Winter', 'Spring', 'LateFall', 'Fall'))", "SampleID, FieldYear, Race", "Race", "Race = 'Fall'"),
    _steelhead_counts("index_rbt_counts", "clean_catch_index", "trawl_effort"),
    """
index_races(Race) AS (VALUES ('Winter'), ('Spring'), ('LateFall'), ('Fall')),
index_chn_domain AS (
  SELECT DISTINCT Race, Origin FROM index_origin_counts
  UNION
  SELECT r.Race, 'Wild' FROM index_races r
  WHERE EXISTS (SELECT 1 FROM trawl_effort e WHERE NOT EXISTS (
    SELECT 1 FROM index_origin_counts c WHERE c.SampleID = e.SampleID AND c.Race = r.Race))
)""",
    _origin_domain("index_rbt_domain", "index_rbt_counts", "trawl_effort"),
    _grid("index_chn_cpue", "trawl_effort", _TRAWL_GRID_COLS, "index_origin_counts", "index_chn_domain",
          ["Race", "Origin"]),
    _grid("index_rbt_cpue", "trawl_effort", _TRAWL_GRID_COLS, "index_rbt_counts", "index_rbt_domain", ["Origin"]),
    _nested("index_chn_monthly", "index_chn_cpue", _TRAWL_LEVELS, ["Race", "Origin"]),
    _nested("index_rbt_monthly", "index_rbt_cpue", _TRAWL_LEVELS, ["Origin"]),
    """
annual_index AS (
  SELECT FieldYear, description AS Location, Species, Race,
    CASE Origin WHEN 'Marked_Total' THEN 'MarkedHatchery' WHEN 'Marked_Count' THEN 'MarkedHatchery'
                WHEN 'Unmarked_Total' THEN 'UnmarkedHatchery' ELSE Origin END AS Origin,
    avg(AvgCPUE) * 10000 AS AnnualCPUE
  FROM (
    SELECT FieldYear, description, 'CHN' AS Species, Race, Origin, AvgCPUE FROM index_chn_monthly
    UNION ALL
    SELECT FieldYear, description, 'RBT', CAST(NULL AS VARCHAR), Origin, AvgCPUE FROM index_rbt_monthly
  )
  WHERE description IN ('Chipps Island', 'Sherwood Harbor')
  GROUP BY FieldYear, description, Species, Race, Origin
)""",
])

GATE_CTES = """
gate_status_counts AS (
  SELECT strftime(d, '%b') AS MONTH, Status, count(*) AS rows
  FROM (
    SELECT try_strptime(Date, '%m/%d/%Y') AS d, Status FROM gate_log
    WHERE regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  )
  WHERE d IS NOT NULL
  GROUP BY MONTH, Status
),
gate_closure_percent AS (
  SELECT MONTH, open, closed, CAST(closed * 100 AS DOUBLE) / (open + closed) AS Percent
  FROM (
    SELECT MONTH,
      CAST(coalesce(sum(rows) FILTER (WHERE Status = 'open'), 0) AS BIGINT) AS open,
      CAST(coalesce(sum(rows) FILTER (WHERE Status = 'closed'), 0) AS BIGINT) AS closed
    FROM gate_status_counts GROUP BY MONTH
  )
)"""

_ALL_CTES = "WITH" + ",".join(
    [EFFORT_CTES, CATCH_CTES, RELEASE_CTES, ORIGIN_CTES, CPUE_CTES, REPORT_CTES, LENGTH_CTES, INDEX_CTES, GATE_CTES]
) + "\n"


def _q(select: str) -> str:
    return _ALL_CTES + select.strip() + "\n"


# ---------------------------------------------------------------------------
# One statement per named query.
# ---------------------------------------------------------------------------

REPORT_WINDOW_SAMPLES_SQL = _q("SELECT * FROM window_samples")
VALID_SAMPLES_SQL = _q("SELECT * FROM valid_samples")
TRAWL_EFFORT_SQL = _q("SELECT * FROM trawl_effort")
SEINE_EFFORT_SQL = _q("SELECT * FROM seine_effort")
VOLUME_OUTLIERS_SQL = _q("SELECT * FROM volume_outliers")
OUTLIER_COUNT_SQL = _q("SELECT count(*) AS outliers FROM volume_outliers")
EFFORT_SUMMARY_SQL = _q("""
SELECT Gear, Location, FieldYear, MONTH, count(*) AS Samples, sum(Volume) AS TotalVolume
FROM (
  SELECT 'trawl' AS Gear, description AS Location, FieldYear, MONTH, Volume FROM trawl_effort
  UNION ALL
  SELECT 'seine', 'region_' || CAST(RegionCode AS VARCHAR), FieldYear, MONTH, Volume FROM seine_effort
)
GROUP BY Gear, Location, FieldYear, MONTH
""")
CATCH_KEY_RANGE_SQL = _q("""
SELECT c.* FROM fish_catch c, (SELECT min(SampleID) AS lo, max(SampleID) AS hi FROM window_samples) b
WHERE c.SampleID BETWEEN b.lo AND b.hi
""")
CATCH_TABLE_TOTALS_SQL = _q("""
SELECT b.lo AS min_sample_id, b.hi AS max_sample_id, count(c.CatchID) AS catch_rows,
  CAST(CASE WHEN count(c.Count) = count(c.CatchID) THEN sum(c.Count) END AS BIGINT) AS fish
FROM (SELECT min(SampleID) AS lo, max(SampleID) AS hi FROM window_samples) b
LEFT JOIN fish_catch c ON c.SampleID BETWEEN b.lo AND b.hi
GROUP BY b.lo, b.hi
""")
ORPHAN_CATCH_ROWS_SQL = _q("""
SELECT * FROM fish_catch c WHERE NOT EXISTS (SELECT 1 FROM net_samples s WHERE s.SampleID = c.SampleID)
""")
SPLICE_CORRECTIONS_SQL = _q("SELECT * FROM spliced")
CLEAN_CATCH_SQL = _q("SELECT * FROM clean_catch")
LENGTH_FREQUENCY_SQL = _q("SELECT * FROM length_frequency")
CATCH_WITH_TAG_READS_SQL = _q("SELECT * FROM catch_with_tag_reads")
CLEAN_CATCH_INDEX_SQL = _q("SELECT * FROM clean_catch_index")
RELEASE_REGISTRY_SQL = _q("SELECT * FROM release_registry")
RELEASE_CODE_DISTINCT_VALUES_SQL = _q("""
SELECT DISTINCT column_name, value FROM (
  SELECT 'tag_code_or_release_id' AS column_name, tag_code_or_release_id AS value FROM hatchery_releases
  UNION ALL SELECT 'cwt_1st_mark', cwt_1st_mark FROM hatchery_releases
  UNION ALL SELECT 'cwt_2nd_mark', cwt_2nd_mark FROM hatchery_releases
  UNION ALL SELECT 'non_cwt_1st_mark', non_cwt_1st_mark FROM hatchery_releases
  UNION ALL SELECT 'non_cwt_2nd_mark', non_cwt_2nd_mark FROM hatchery_releases
)
""")
RELEASE_CODE_PREVIEW_SQL = _q("""
SELECT DISTINCT tag_code_or_release_id FROM hatchery_releases WHERE tag_code_or_release_id IS NOT NULL
ORDER BY tag_code_or_release_id LIMIT 6
""")
TEXT_COLUMN_CHECK_SQL = """
SELECT column_name, data_type = 'VARCHAR' AS is_text
FROM information_schema.columns
WHERE table_name = 'hatchery_releases'
  AND column_name IN ('tag_code_or_release_id', 'cwt_1st_mark', 'cwt_2nd_mark', 'non_cwt_1st_mark',
                      'non_cwt_2nd_mark')
"""
CHINOOK_TRAWL_EXPANSION_SQL = _q("SELECT * FROM chinook_trawl_expansion")
TAG_CATCH_DETAIL_SQL = _q(f"""
SELECT e.SampleID, e.FieldYear, e.MONTH, e.DAY, e.description, e.StationCode, e.MethodCode, e.Volume,
       x.TagCode, x.RatioUnmarkedvsMarked, x.Race, x.MarkCode, x.SumOfCatchCount, x.Marked_Count,
       x.Marked_Count_per_tagcode, x.Unmarked_Count_per_tagcode
FROM trawl_effort e JOIN chinook_trawl_expansion x ON e.SampleID = x.SampleID
WHERE e.FieldYear = {REPORT_YEAR}
""")
CHINOOK_TRAWL_ORIGIN_COUNTS_SQL = _q("SELECT * FROM chinook_trawl_origin_counts")
CHINOOK_SEINE_ORIGIN_COUNTS_SQL = _q("SELECT * FROM chinook_seine_origin_counts")
STEELHEAD_TRAWL_ORIGIN_COUNTS_SQL = _q("SELECT * FROM steelhead_trawl_origin_counts")
STEELHEAD_SEINE_ORIGIN_COUNTS_SQL = _q("SELECT * FROM steelhead_seine_origin_counts")
INDEX_ORIGIN_COUNTS_SQL = _q("SELECT * FROM index_origin_counts")
INDEX_ORIGIN_COUNTS_STEELHEAD_SQL = _q("SELECT * FROM index_rbt_counts")
CHINOOK_TRAWL_SAMPLE_CPUE_SQL = _q("""
SELECT SampleID, FieldYear, MONTH, DAY, description, StationCode, MethodCode, Volume, 'CHN' AS OrganismCode,
       CustomRaceGroup, Origin, Count, CPUE FROM chn_trawl_cpue
""")
CHINOOK_SEINE_SAMPLE_CPUE_SQL = _q("""
SELECT SampleID, FieldYear, MONTH, RegionCode, StationCode, Volume, 'CHN' AS OrganismCode,
       CustomRaceGroup, Origin, Count, CPUE FROM chn_seine_cpue
""")
STEELHEAD_TRAWL_SAMPLE_CPUE_SQL = _q("""
SELECT SampleID, FieldYear, MONTH, DAY, description, StationCode, Volume, 'RBT' AS OrganismCode,
       Origin, Count, CPUE FROM rbt_trawl_cpue
""")
CHINOOK_TRAWL_MONTHLY_MEANS_SQL = _q("SELECT * FROM chn_trawl_monthly")
CHINOOK_TRAWL_MONTHLY_MEANS_ALL_YEARS_SQL = _q("SELECT * FROM chn_trawl_monthly_means_all")
CHINOOK_TRAWL_ANNUAL_MEANS_SQL = _q("SELECT * FROM chn_trawl_annual")
CHINOOK_SEINE_MONTHLY_MEANS_SQL = _q("SELECT * FROM chn_seine_monthly")
CHINOOK_SEINE_ANNUAL_MEANS_SQL = _q("SELECT * FROM chn_seine_annual")
STEELHEAD_TRAWL_MONTHLY_MEANS_SQL = _q("SELECT * FROM rbt_trawl_monthly")
STEELHEAD_TRAWL_MONTHLY_MEANS_ALL_YEARS_SQL = _q("SELECT * FROM rbt_trawl_monthly_means_all")
STEELHEAD_TRAWL_ANNUAL_MEANS_SQL = _q("SELECT * FROM rbt_trawl_annual")
STEELHEAD_SEINE_MONTHLY_MEANS_SQL = _q("SELECT * FROM rbt_seine_monthly")
STEELHEAD_SEINE_ANNUAL_MEANS_SQL = _q("SELECT * FROM rbt_seine_annual")
COMBINED_MONTHLY_REPORT_SQL = _q("SELECT * FROM combined_monthly")
COMBINED_ANNUAL_REPORT_SQL = _q("SELECT * FROM combined_annual")
MONTHLY_SERIES_BY_AREA_SQL = _q("SELECT * FROM monthly_series")
ANNUAL_SERIES_BY_AREA_SQL = _q("SELECT * FROM annual_series")
ANNUAL_INDEX_SQL = _q("SELECT * FROM annual_index")
CHINOOK_CHIPPS_LENGTHS_SQL = _q("SELECT * FROM chinook_lengths")
STEELHEAD_CHIPPS_LENGTHS_SQL = _q("SELECT * FROM steelhead_lengths")
LENGTH_DISTRIBUTION_SQL = _q("""
SELECT FieldYear, bin_start, fish, CAST(fish AS DOUBLE) / sum(fish) OVER (PARTITION BY FieldYear) AS share
FROM (
  SELECT FieldYear, CAST(10 * floor(ForkLength / 10) AS DOUBLE) AS bin_start, count(*) AS fish
  FROM chinook_lengths WHERE MarkCode = 'None' GROUP BY FieldYear, bin_start
)
""")
LENGTH_MEDIAN_SQL = _q("""
SELECT FieldYear, count(*) AS fish, quantile_cont(ForkLength, 0.5) AS median_length
FROM chinook_lengths WHERE MarkCode = 'None' GROUP BY FieldYear
""")
GATE_STATUS_COUNTS_SQL = _q("SELECT * FROM gate_status_counts")
GATE_CLOSURE_PERCENT_SQL = _q("SELECT * FROM gate_closure_percent")
RECONCILE_TOTALS_SQL = _q(f"""
SELECT scope, CAST(b AS BIGINT) AS before, CAST(a AS BIGINT) AS after, CAST(a - b AS BIGINT) AS difference,
       abs(a - b) <= 50 AS within
FROM (
  SELECT 'replaced' AS scope,
    (SELECT sum(c.Count) FROM fish_catch c JOIN valid_samples v ON c.SampleID = v.SampleID
     WHERE c.OrganismCode IN ('CHN', 'RBT') AND v.SampleDate <= DATE '{_CUTOVER}'
       AND (c.MarkCode IS NULL OR c.MarkCode NOT IN ('none', 'None'))) AS b,
    (SELECT sum(CWTCount) FROM corrected_tags WHERE SampleID IN (
       SELECT SampleID FROM valid_samples WHERE SampleDate <= DATE '{_CUTOVER}')) AS a
  UNION ALL
  SELECT 'all',
    (SELECT sum(c.Count) FROM fish_catch c JOIN valid_samples v ON c.SampleID = v.SampleID
     WHERE c.OrganismCode IN ('CHN', 'RBT')),
    (SELECT sum(Count) FROM spliced)
)
""")
CODE_VALUE_COUNTS_SQL = _q("""
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'MarkCode' AS column_name, MarkCode AS value FROM spliced
  UNION ALL SELECT 'TagCode', TagCode FROM spliced
  UNION ALL SELECT 'RaceByTag', RaceByTag FROM spliced
  UNION ALL SELECT 'RaceByLength', RaceByLength FROM spliced
)
GROUP BY column_name, value
""")
ADULT_TAG_RACE_CHECK_SQL = _q("""
SELECT count(*) FILTER (WHERE RaceByTag = 'Adult') > 0 AS any_adult,
       count(*) FILTER (WHERE RaceByTag = 'Adult') AS adult_rows
FROM spliced
""")
DUPLICATE_TAG_AUDIT_SQL = _q(r"""
SELECT RaceByTag, CAST(sum(SumOfCatchCount) AS BIGINT) AS fish, count(*) AS rows
FROM clean_catch
WHERE OrganismCode = 'CHN' AND TagCode IN (
  SELECT regexp_replace(tag_code_or_release_id, '\*[^*]*$', '') FROM hatchery_releases
  WHERE contains(tag_code_or_release_id, '*'))
GROUP BY RaceByTag
""")
CONSERVATION_CHECK_SQL = _q("""
SELECT Gear, SampleID, CustomRaceGroup, origin_sum, total FROM (
  SELECT Gear, SampleID, CustomRaceGroup,
    CAST(CASE WHEN count(Count) = count(*) THEN sum(Count) END AS BIGINT) AS origin_sum,
    max(Total_CHN) AS total
  FROM (
    SELECT 'trawl' AS Gear, * FROM chinook_trawl_origin_counts
    UNION ALL SELECT 'seine', * FROM chinook_seine_origin_counts
  )
  GROUP BY Gear, SampleID, CustomRaceGroup
)
WHERE origin_sum IS NULL OR total IS NULL OR origin_sum <> total
""")
FIELD_YEAR_CHECK_SQL = _q(f"""
SELECT table_name, FieldYear, count(*) AS rows FROM (
  SELECT 'chinook_trawl_monthly_means' AS table_name, FieldYear FROM chn_trawl_monthly
  UNION ALL SELECT 'chinook_seine_monthly_means', FieldYear FROM chn_seine_monthly
  UNION ALL SELECT 'steelhead_trawl_monthly_means', FieldYear FROM rbt_trawl_monthly
  UNION ALL SELECT 'steelhead_seine_monthly_means', FieldYear FROM rbt_seine_monthly
)
WHERE FieldYear IS DISTINCT FROM {REPORT_YEAR}
GROUP BY table_name, FieldYear
""")
ORIGIN_DOMAIN_CHECK_SQL = _q("""
SELECT DISTINCT Origin FROM (
  SELECT Origin FROM combined_monthly UNION ALL SELECT Origin FROM combined_annual
)
WHERE Origin IS NULL OR Origin NOT IN ('Marked_Total', 'Marked_Count', 'Unmarked_Total', 'Wild', 'Unknown')
""")
REPORT_TABLE_ROWS_SQL = _q("""
SELECT 'CHNcustom_Trawl_Monthly_Means_CurrentYear' AS table_name, count(*) AS rows FROM chn_trawl_monthly
UNION ALL SELECT 'CHNcustom_Trawl_Annual_Means', count(*) FROM chn_trawl_annual
UNION ALL SELECT 'CHNcustom_SEIN_Monthly_Means_CurrentYear', count(*) FROM chn_seine_monthly
UNION ALL SELECT 'CHNcustom_SEIN_Annual_Means', count(*) FROM chn_seine_annual
UNION ALL SELECT 'RBT_Trawl_Monthly_Means_CurrentYear', count(*) FROM rbt_trawl_monthly
UNION ALL SELECT 'RBT_Trawl_Annual_Means', count(*) FROM rbt_trawl_annual
UNION ALL SELECT 'RBT_SEIN_Monthly_Means_CurrentYear', count(*) FROM rbt_seine_monthly
UNION ALL SELECT 'RBT_SEIN_Annual_Means', count(*) FROM rbt_seine_annual
UNION ALL SELECT 'CHN_Chipps_FL', count(*) FROM chinook_lengths
UNION ALL SELECT 'RBT_Chipps_FL', count(*) FROM steelhead_lengths
""")
FIGURE_SERIES_ROWS_SQL = _q("""
SELECT 'monthly_' || a.Area AS series, count(m.Area) AS rows
FROM (VALUES ('Sac'), ('SJ'), ('Delta'), ('Chipps_Bay')) a(Area) LEFT JOIN monthly_series m ON m.Area = a.Area
GROUP BY a.Area
UNION ALL
SELECT 'annual_' || a.Area, count(s.Area)
FROM (VALUES ('Delta'), ('Chipps_Bay')) a(Area) LEFT JOIN annual_series s ON s.Area = a.Area
GROUP BY a.Area
UNION ALL
SELECT 'gate_closure', count(*) FROM gate_closure_percent
""")
INDEX_CONSERVATION_CHECK_SQL = _q("""
SELECT SampleID, Race, origin_sum, total FROM (
  SELECT SampleID, Race, CAST(CASE WHEN count(Count) = count(*) THEN sum(Count) END AS BIGINT) AS origin_sum,
         max(Total_CHN) AS total
  FROM index_origin_counts GROUP BY SampleID, Race
)
WHERE origin_sum IS NULL OR total IS NULL OR origin_sum <> total
""")
SAMPLE_QUARANTINE_SQL = _q(f"""
SELECT * FROM (
  SELECT *,
    CASE
      WHEN NOT coalesce(SampleDate BETWEEN DATE '{_START}' AND DATE '{_END}', FALSE) THEN 'outside window'
      WHEN NOT coalesce(regexp_full_match(SampleTime, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}'), FALSE)
        THEN 'bad time'
      WHEN NOT CAST(split_part(SampleTime, ':', 1) AS INTEGER) BETWEEN 6 AND 18 THEN 'outside daylight'
      WHEN NOT coalesce(MethodCode IN ('KDTR', 'MWTR', 'SEIN'), FALSE) THEN 'method'
      WHEN NOT coalesce(GearConditionCode IN ('1', '2'), FALSE) THEN 'gear condition'
      WHEN NOT (FlowDebris IS NULL OR FlowDebris = 'N') THEN 'debris'
    END AS failed_rule
  FROM net_samples
)
WHERE failed_rule IS NOT NULL
""")
SEINE_OUTLIERS_SQL = _q("""
SELECT * FROM (
  SELECT *,
    CASE
      WHEN NOT coalesce(SeineLength <= 15, FALSE) THEN 'length'
      WHEN Volume IS NULL THEN 'no volume'
      WHEN RegionCode IS NULL THEN 'no region'
      WHEN StationCode IN ({_EXCLUDED_SEINE}) THEN 'excluded station'
    END AS failed_rule
  FROM valid_samples WHERE MethodCode = 'SEIN'
)
WHERE failed_rule IS NOT NULL
""".replace("{_EXCLUDED_SEINE}", _EXCLUDED_SEINE))
SORTED_LENGTH_FREQUENCY_SQL = _q("""
SELECT row_number() OVER (ORDER BY SampleID NULLS LAST, OrganismCode NULLS LAST, MarkCode NULLS LAST, StageCode NULLS LAST,
         TagCode NULLS LAST, RaceByTag NULLS LAST, RaceByLength NULLS LAST, ForkLength NULLS LAST) AS Position, *
FROM length_frequency
""")
_RECOVERED = """
recovered AS (
  SELECT c.TagCode, c.SumOfCatchCount AS fish, v.SampleDate, c.SampleID
  FROM clean_catch c JOIN valid_samples v ON c.SampleID = v.SampleID
  WHERE c.OrganismCode = 'CHN' AND c.MarkCode = 'Marked' AND c.SumOfCatchCount > 0
)"""

HATCHERY_RECOVERIES_SQL = _ALL_CTES.rstrip() + f""",{_RECOVERED},
codes AS (
  SELECT tag_code_or_release_id AS TagCode,
    sum({_slot_sum("{m} IS NOT NULL AND {m} NOT IN ('0000', '0009', '9000', '9009')")}) AS released_marked,
    CAST(min(CASE
      WHEN regexp_full_match(first_release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_strptime(first_release_date, '%Y-%m-%d')
      WHEN regexp_full_match(first_release_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN try_strptime(first_release_date, '%m/%d/%Y')
      WHEN regexp_full_match(first_release_date, '[0-9]{{8}}') THEN try_strptime(first_release_date, '%Y%m%d')
    END) AS DATE) AS release_date
  FROM (SELECT DISTINCT * FROM hatchery_releases) GROUP BY 1
),
caught AS (
  SELECT TagCode, sum(fish) AS fish, min(SampleDate) AS first_recovery, max(SampleDate) AS last_recovery
  FROM recovered GROUP BY TagCode
)
SELECT c.TagCode, released_marked, release_date, CAST(coalesce(fish, 0) AS BIGINT) AS recovered, first_recovery,
  last_recovery, CAST(first_recovery - release_date AS INTEGER) AS days_to_first,
  CASE WHEN released_marked <> 0 THEN coalesce(fish, 0) / released_marked END AS recovery_rate
FROM codes c LEFT JOIN caught k ON c.TagCode = k.TagCode
"""

LENGTH_RACE_ACCURACY_SQL = _q("""
SELECT TrueRun, RaceByLength, CAST(sum(n) AS BIGINT) AS fish, sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY TrueRun), 0) AS share
FROM (
  SELECT TagCode, min(RaceByCWT) AS TrueRun FROM release_registry GROUP BY TagCode HAVING count(DISTINCT RaceByCWT) = 1
) r JOIN (SELECT *, coalesce(SumOfCatchCount, 0) AS n FROM clean_catch WHERE OrganismCode = 'CHN') c ON c.TagCode = r.TagCode
GROUP BY TrueRun, RaceByLength
""")

PASSAGE_TIMING_SQL = _ALL_CTES.rstrip() + """,
tow_rates AS (
  SELECT SampleID, FieldYear, description, StationCode, 'CHN_' || CustomRaceGroup AS Species, sum(coalesce(CPUE, 0)) AS rate
  FROM chn_trawl_cpue GROUP BY ALL
  UNION ALL
  SELECT SampleID, FieldYear, description, StationCode, 'RBT', sum(coalesce(CPUE, 0)) FROM rbt_trawl_cpue GROUP BY ALL
),
station_rates AS (
  SELECT t.FieldYear, SampleDate, t.description, t.StationCode, Species, avg(rate) AS rate
  FROM tow_rates t JOIN trawl_effort e ON t.SampleID = e.SampleID GROUP BY ALL
),
daily_rates AS (
  SELECT FieldYear, SampleDate, description, Species, avg(rate) AS rate FROM station_rates GROUP BY ALL
),
shares AS (
  SELECT *, sum(rate) OVER (g ORDER BY SampleDate) / nullif(sum(rate) OVER g, 0) + 1e-9 AS reached
  FROM daily_rates WINDOW g AS (PARTITION BY FieldYear, description, Species)
)
SELECT FieldYear, description, Species, count(*) AS sampled_days, min(SampleDate) FILTER (reached >= 0.1) AS p10,
  min(SampleDate) FILTER (reached >= 0.5) AS p50, min(SampleDate) FILTER (reached >= 0.9) AS p90
FROM shares GROUP BY FieldYear, description, Species
"""

DELTA_TRANSIT_SQL = _ALL_CTES.rstrip() + f""",{_RECOVERED},
site_days AS (
  SELECT r.TagCode, e.FieldYear, e.description, r.SampleDate, sum(r.fish) AS fish
  FROM recovered r JOIN trawl_effort e ON r.SampleID = e.SampleID
  WHERE r.TagCode IN (SELECT tag_code_or_release_id FROM hatchery_releases)
    AND e.description IN ('Sherwood Harbor', 'Mossdale', 'Chipps Island')
  GROUP BY ALL
),
so_far AS (
  SELECT *, sum(fish) OVER (g ORDER BY SampleDate) AS caught, sum(fish) OVER g AS total
  FROM site_days WINDOW g AS (PARTITION BY TagCode, FieldYear, description)
),
half AS (
  SELECT TagCode, FieldYear, description, CAST(max(total) AS BIGINT) AS fish,
    min(SampleDate) FILTER (2 * caught >= total) AS reached
  FROM so_far GROUP BY TagCode, FieldYear, description
)
SELECT i.TagCode, i.FieldYear, i.description AS Entrance, i.fish AS entrance_fish, o.fish AS exit_fish,
  i.reached AS entrance_date, o.reached AS exit_date, CAST(o.reached - i.reached AS INTEGER) AS transit_days
FROM half i JOIN half o ON i.TagCode = o.TagCode AND i.FieldYear = o.FieldYear
WHERE i.description <> 'Chipps Island' AND o.description = 'Chipps Island'
"""

GATE_PASSAGE_SQL = _ALL_CTES.rstrip() + """,
gate_days AS (
  SELECT d AS SampleDate, min(Status) AS gate
  FROM (SELECT CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) AS d, Status FROM gate_log
        WHERE regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND Status IN ('open', 'closed'))
  WHERE d IS NOT NULL GROUP BY d HAVING count(DISTINCT Status) = 1
),
all_cpue AS (
  SELECT SampleID, description AS Location, StationCode, Volume, 'CHN_' || CustomRaceGroup AS Species, CPUE FROM chn_trawl_cpue
  UNION ALL SELECT SampleID, description, StationCode, Volume, 'RBT', CPUE FROM rbt_trawl_cpue
  UNION ALL SELECT SampleID, 'region_' || RegionCode, StationCode, Volume, 'CHN_' || CustomRaceGroup, CPUE FROM chn_seine_cpue
  UNION ALL SELECT SampleID, 'region_' || RegionCode, StationCode, Volume, 'RBT', CPUE FROM rbt_seine_cpue
),
sample_rates AS (
  SELECT SampleID, Location, StationCode, Species, sum(coalesce(CPUE, 0)) AS rate FROM all_cpue WHERE Volume <> 0 GROUP BY ALL
),
station_rates AS (
  SELECT SampleDate, Location, r.StationCode, Species, avg(rate) AS rate
  FROM sample_rates r JOIN valid_samples v ON r.SampleID = v.SampleID GROUP BY ALL
),
daily_rates AS (SELECT SampleDate, Location, Species, avg(rate) AS rate FROM station_rates GROUP BY ALL)
SELECT Location, Species, strftime(d.SampleDate, '%b') AS MONTH, count(*) FILTER (gate = 'open') AS open_days,
  count(*) FILTER (gate = 'closed') AS closed_days, avg(rate) FILTER (gate = 'open') AS open_rate,
  avg(rate) FILTER (gate = 'closed') AS closed_rate
FROM daily_rates d JOIN gate_days g ON d.SampleDate = g.SampleDate GROUP BY ALL
"""

# Without a cutover inside the sampled time no catch is replaced by corrections.
_AS_RECORDED = COMBINED_ANNUAL_REPORT_SQL.replace(f"DATE '{_CUTOVER}'", "DATE '1900-01-01'")
CORRECTION_IMPACT_SQL = f"""
SELECT FieldYear, Location, Species, Origin, r.AvgCPUE AS RecordedCPUE, c.AvgCPUE AS CorrectedCPUE
FROM ({_AS_RECORDED}) r FULL JOIN ({COMBINED_ANNUAL_REPORT_SQL}) c USING (FieldYear, Location, Species, Origin)
"""


def _spread(levels: str, month: str, location: str, species: str, cats: str) -> str:
    """The number, mean and variance of the values below each month, from the last level but one of the nested means."""
    return f"""
  SELECT FieldYear, MONTH, {location} AS Location, {species} AS Species, Origin, count(v) AS n, avg(v) AS rate,
    bool_or(isinf(v)) AS endless, CASE WHEN NOT bool_or(isinf(v)) THEN var_samp(CASE WHEN isinf(v) THEN NULL ELSE v END) END AS variance
  FROM {levels} WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY FieldYear, MONTH, {month}, {cats}"""


_REGION, _RACES = "'region_' || CAST(RegionCode AS VARCHAR)", "'CHN_' || CustomRaceGroup"
ANNUAL_RATE_PRECISION_SQL = _ALL_CTES.rstrip() + f""",
spread AS ({" UNION ALL ".join([
    _spread("chn_trawl_monthly_all_l1", "description", "description", _RACES, "CustomRaceGroup, Origin"),
    _spread("chn_seine_monthly_all_l0", "RegionCode", _REGION, _RACES, "CustomRaceGroup, Origin"),
    _spread("rbt_trawl_monthly_all_l1", "description", "description", "'RBT'", "Origin"),
    _spread("rbt_seine_monthly_all_l0", "RegionCode", _REGION, "'RBT'", "Origin"),
])}
),
months AS (
  SELECT *, avg(variance) OVER (PARTITION BY FieldYear, Location, Species, Origin) AS typical FROM spread
)
SELECT r.FieldYear, r.Location, r.Species, r.Origin, any_value(r.AvgCPUE) AS AvgCPUE,
  CASE WHEN NOT bool_or(endless) AND count(typical) > 0 THEN sqrt(sum(coalesce(variance, typical) / n)) / count(*) END AS StandardError,
  count(*) AS months, count(*) FILTER (n = 1) AS single_months
FROM combined_annual r JOIN months m
  ON r.FieldYear = m.FieldYear AND r.Location = m.Location AND r.Species = m.Species AND r.Origin = m.Origin
GROUP BY r.FieldYear, r.Location, r.Species, r.Origin
"""
