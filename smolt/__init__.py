"""smolt: catch-per-unit-effort analytics for juvenile salmon monitoring surveys, on Spark.

The package turns raw survey tables (net samples, catch, stations, hatchery tag
releases, late tag corrections, tag reads and a gate log) into sampling effort,
cleaned catch, origin-split counts, zero-filled CPUE, nested monthly and annual
means, length tables, figure series and data-quality findings.

Layout:
  config      report and index profile settings
  schemas     declared input schemas
  sources     readers and writers
  functions   Column helpers (null-safe membership, IEEE division, calendar)
  operators   DataFrame transforms (effort, catch, releases, origin, rates, ...)
  plans       named queries and whole jobs composed from the operators
  streaming   Structured Streaming variants of the catch jobs
"""

from smolt.config import INDEX, REPORT, Profile, SurveyConfig

__all__ = ["INDEX", "REPORT", "Profile", "SurveyConfig"]
