"""Loading survey inputs with declared schemas.

Every input is read with the schema in ``smolt.schemas``: codes such as ``012345``
stay text and no type is inferred from the data. Tables can come from Parquet
folders (the default), headed CSV exports or a JDBC database.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from smolt import schemas
from smolt.functions import typed


# Tables that the annual report is made from.
REPORT_INPUTS = ("net_samples", "survey_stations", "fish_catch", "corrected_tags", "hatchery_releases")


@dataclass(frozen=True)
class SurveyTables:
    """The survey inputs of one run, each a DataFrame with its declared schema."""

    samples: DataFrame
    stations: DataFrame
    catch: DataFrame
    corrected_tags: DataFrame
    tag_reads: DataFrame
    releases: DataFrame
    gate_log: DataFrame


def _path(root: str, name: str, fmt: str) -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one input table by name with its declared schema."""
    schema = schemas.INPUTS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(_path(root, name, fmt))
    if fmt == "csv":
        return read_text_export(spark, _path(root, name, fmt), schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_text_export(spark: SparkSession, path: str, schema: T.StructType, null_text: str = "NA") -> DataFrame:
    """Headed comma-separated text exported from a survey database, with a declared schema.

    Columns are found by name. Text is kept as written: leading zeros, outer spaces,
    commas, quotes (doubled inside quotes) and line breaks count, and an empty text
    in quotes is not null. ``null_text`` is null, and so is a number or date that
    can't be read; its row stays. A file is read by one task because texts may hold
    line breaks, so large exports should come in several files.
    """
    read = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", null_text)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return read.select(*(typed(f"`{f.name}`", f.dataType).alias(f.name) for f in schema.fields))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "") -> DataFrame:
    """Headed CSV with a declared schema; the null token is configurable (``NA`` or empty)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", null_value)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Whole database table through Spark's JDBC source.

    With a numeric partition column and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    Connection settings come from the caller; none are stored here.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None and bounds is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def file_states(spark: SparkSession, root: str, name: str) -> list[tuple[str, int, int]]:
    """(path, size, time of change) of each data file of an input table, in order of path; none if it is absent."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_path(root, name, "parquet"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def input_state(spark: SparkSession, root: str, names: tuple[str, ...] = tuple(sorted(schemas.INPUTS))) -> str:
    """A digest of the folder's full path and of the names, sizes and times of the files of the named input tables.

    It changes whenever an input changes, so results kept under it are never taken for those of other data.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = [fs.makeQualified(folder).toString()]
    for name in names:
        seen += [f"{path} {size} {changed}" for path, size, changed in file_states(spark, root, name)]
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()


def stored_schema(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> T.StructType:
    """Schema as stored in the files (Parquet footers), without reading any rows."""
    if fmt != "parquet":
        raise ValueError("stored types are only known for self-describing formats")
    return spark.read.parquet(_path(root, name, fmt)).schema


def load_report_exports(spark: SparkSession, root: str) -> SurveyTables:
    """The five tables of the annual report from text exports under ``root`` (``<name>.csv``); the others are empty."""
    tables = {name: read_table(spark, root, name, "csv") for name in REPORT_INPUTS}
    none = {name: spark.createDataFrame([], schemas.INPUTS[name]) for name in ("tag_reads", "gate_log")}
    return SurveyTables(
        samples=tables["net_samples"], stations=tables["survey_stations"], catch=tables["fish_catch"],
        corrected_tags=tables["corrected_tags"], releases=tables["hatchery_releases"], **none,
    )


def load_survey(spark: SparkSession, root: str, fmt: str = "parquet") -> SurveyTables:
    """All survey inputs under ``root`` (one ``<name>.<fmt>`` folder or file per table)."""
    return SurveyTables(
        samples=read_table(spark, root, "net_samples", fmt),
        stations=read_table(spark, root, "survey_stations", fmt),
        catch=read_table(spark, root, "fish_catch", fmt),
        corrected_tags=read_table(spark, root, "corrected_tags", fmt),
        tag_reads=read_table(spark, root, "tag_reads", fmt),
        releases=read_table(spark, root, "hatchery_releases", fmt),
        gate_log=read_table(spark, root, "gate_log", fmt),
    )
