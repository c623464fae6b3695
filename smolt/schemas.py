"""Declared schemas of the survey inputs and of the published report tables.

Inputs are always read with these schemas so that codes with leading zeros stay
text and no type is guessed from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """Nullable columns from a "name TYPE, name TYPE" list (usable before a session exists)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SAMPLES = _schema(
    "SampleID BIGINT, SampleDate DATE, SampleTime STRING, StationCode STRING, MethodCode STRING, "
    "GearConditionCode STRING, FlowDebris STRING, FlowmeterDifference DOUBLE, SeineLength DOUBLE, "
    "SeineWidth DOUBLE, SeineDepth DOUBLE"
)
STATIONS = _schema("station_code STRING, description STRING, RegionCode INT")
CATCH = _schema(
    "CatchID BIGINT, SampleID BIGINT, OrganismCode STRING, MarkCode STRING, StageCode STRING, "
    "TagCode STRING, RaceByTag STRING, RaceByLength STRING, ForkLength DOUBLE, Count BIGINT"
)
CORRECTED_TAGS = _schema(
    "SampleID BIGINT, OrganismCode STRING, MarkCode STRING, StageCode STRING, TagCode STRING, "
    "RaceByTag STRING, RaceByLength STRING, ForkLength DOUBLE, CWTCount BIGINT"
)
TAG_READS = _schema("CatchID BIGINT, TagCode STRING, RaceByTag STRING")
RELEASES = _schema(
    "tag_code_or_release_id STRING, run STRING, first_release_date STRING, "
    "cwt_1st_mark STRING, cwt_1st_mark_count DOUBLE, cwt_2nd_mark STRING, cwt_2nd_mark_count DOUBLE, "
    "non_cwt_1st_mark STRING, non_cwt_1st_mark_count DOUBLE, non_cwt_2nd_mark STRING, "
    "non_cwt_2nd_mark_count DOUBLE"
)
GATE_LOG = _schema("Date STRING, Status STRING")

# Table name in storage -> declared schema.
INPUTS = {
    "net_samples": SAMPLES,
    "survey_stations": STATIONS,
    "fish_catch": CATCH,
    "corrected_tags": CORRECTED_TAGS,
    "tag_reads": TAG_READS,
    "hatchery_releases": RELEASES,
    "gate_log": GATE_LOG,
}

# Published report tables (written as headed CSV and read back by the figure job).
CHN_TRAWL_MONTHLY = _schema(
    "FieldYear INT, MONTH STRING, description STRING, OrganismCode STRING, CustomRaceGroup STRING, "
    "Origin STRING, AvgCPUE DOUBLE"
)
CHN_TRAWL_ANNUAL = _schema(
    "FieldYear INT, description STRING, OrganismCode STRING, CustomRaceGroup STRING, Origin STRING, "
    "AvgCPUE DOUBLE"
)
CHN_SEINE_MONTHLY = _schema(
    "FieldYear INT, MONTH STRING, RegionCode INT, OrganismCode STRING, CustomRaceGroup STRING, "
    "Origin STRING, AvgCPUE DOUBLE"
)
CHN_SEINE_ANNUAL = _schema(
    "FieldYear INT, RegionCode INT, OrganismCode STRING, CustomRaceGroup STRING, Origin STRING, "
    "AvgCPUE DOUBLE"
)
RBT_TRAWL_MONTHLY = _schema(
    "FieldYear INT, MONTH STRING, description STRING, OrganismCode STRING, Origin STRING, AvgCPUE DOUBLE"
)
RBT_TRAWL_ANNUAL = _schema(
    "FieldYear INT, description STRING, OrganismCode STRING, Origin STRING, AvgCPUE DOUBLE"
)
RBT_SEINE_MONTHLY = _schema(
    "FieldYear INT, MONTH STRING, RegionCode INT, OrganismCode STRING, Origin STRING, AvgCPUE DOUBLE"
)
RBT_SEINE_ANNUAL = _schema(
    "FieldYear INT, RegionCode INT, OrganismCode STRING, Origin STRING, AvgCPUE DOUBLE"
)
CHN_LENGTHS = _schema(
    "SampleID BIGINT, FieldYear INT, Race STRING, MarkCode STRING, ForkLength DOUBLE, StageCode STRING, N BIGINT"
)
RBT_LENGTHS = _schema(
    "SampleID BIGINT, FieldYear INT, MarkCode STRING, ForkLength DOUBLE, StageCode STRING, N BIGINT"
)

# Report table name -> schema, in publishing order.
REPORT_TABLES = {
    "CHNcustom_Trawl_Monthly_Means_CurrentYear": CHN_TRAWL_MONTHLY,
    "CHNcustom_Trawl_Annual_Means": CHN_TRAWL_ANNUAL,
    "CHNcustom_SEIN_Monthly_Means_CurrentYear": CHN_SEINE_MONTHLY,
    "CHNcustom_SEIN_Annual_Means": CHN_SEINE_ANNUAL,
    "RBT_Trawl_Monthly_Means_CurrentYear": RBT_TRAWL_MONTHLY,
    "RBT_Trawl_Annual_Means": RBT_TRAWL_ANNUAL,
    "RBT_SEIN_Monthly_Means_CurrentYear": RBT_SEINE_MONTHLY,
    "RBT_SEIN_Annual_Means": RBT_SEINE_ANNUAL,
    "CHN_Chipps_FL": CHN_LENGTHS,
    "RBT_Chipps_FL": RBT_LENGTHS,
}

ANNUAL_INDEX = _schema(
    "FieldYear INT, Location STRING, Species STRING, Race STRING, Origin STRING, AnnualCPUE DOUBLE"
)
