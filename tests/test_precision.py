"""Standard errors of annual rates on a few hand-worked months."""

import math

import pytest

from smolt.operators import rates as R
from smolt.operators.precision import annual_precision, monthly_spread

EFFORT = "SampleID long, FieldYear int, MONTH string, RegionCode int, StationCode string, Volume double"


def test_standard_errors(spark):
    """January has rates 2, 0 and 4, February the single rate 3; the next year has one haul, and one without volume."""
    hauls = [(1, 2019, "Jan", 1, "a", 10.0), (2, 2019, "Jan", 1, "b", 10.0), (3, 2019, "Jan", 1, "c", 10.0), (4, 2019, "Feb", 1, "a", 10.0),
             (5, 2020, "Jan", 1, "a", 10.0), (6, 2021, "Jan", 1, "a", 0.0), (7, 2021, "Jan", 1, "b", 10.0), (8, 2021, "Jan", 1, "c", 10.0)]
    fish = [(1, "Wild", 20), (3, "Wild", 40), (4, "Wild", 30), (6, "Wild", 1)]
    domain = spark.createDataFrame([("Wild",), ("Unknown",)], "Origin string")
    spread = monthly_spread(spark.createDataFrame(hauls, EFFORT), spark.createDataFrame(fish, "SampleID long, Origin string, Count long"),
                            domain, ("Origin",), R.SEINE_LEVELS)
    found = {(r.FieldYear, r.Origin): tuple(r)[2:] for r in annual_precision(spread, ("FieldYear", "Origin")).collect()}
    # Rates of 2, 0 and 4 have a variance of 4, which February takes as its own.
    assert found.pop((2019, "Wild")) == pytest.approx((2.5, math.sqrt(4 / 3 + 4) / 2, 2, 1))
    assert found == {
        (2019, "Unknown"): (0.0, 0.0, 2, 1), (2020, "Wild"): (0.0, None, 1, 1), (2020, "Unknown"): (0.0, None, 1, 1),
        (2021, "Wild"): (math.inf, None, 1, 0), (2021, "Unknown"): (0.0, 0.0, 1, 0)}
