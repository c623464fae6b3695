"""Structured Streaming ingest of catch rows.

Catch rows arrive as files. Each micro-batch is cleaned as in the batch
pipeline (salmon of valid samples, the cutover rule, code normalization) and
summed per key in the stream's state store; the checkpoint keeps offsets and
state, so a restart neither loses nor double counts rows. Corrected tag rows
are a static table: their per-key sums are added when a key is written.

The result table is versioned by batch id: batch ``b`` reads version ``b - 1``,
replaces the keys the batch changed and writes version ``b``. A batch replayed
after a failure rewrites the same version with the same content. Readers take
the newest complete version.

Progress belongs to the files it was made from: the stream goes on while catch
files are only added, and starts anew, in a folder of its own, when a file it has
read is changed or gone, or when samples, stations, corrections or settings change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt import config as C
from smolt import schemas
from smolt.operators import catch as K
from smolt.operators import effort as E
from smolt.operators import origin as O
from smolt.operators import rates as R
from smolt.sources.sinks import job_folder, path_exists
from smolt.sources.tables import file_states, input_state, read_table

KEYS = list(K.CATCH_KEYS)
# Tables that every batch is joined to.
STATIC_TABLES = ("corrected_tags", "net_samples", "survey_stations")
READ_FILES = "run int, others string, path string, size long, changed long"


def catch_stream(spark: SparkSession, folder: str, file_name: str = "fish_catch.parque[t]",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch files in ``folder`` as a stream with the declared schema.

    ``file_name`` is a pattern; what it matches may be files or folders of part files.
    """
    reader = spark.readStream.schema(schemas.CATCH)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_name}")


def _partial_sums(rows: DataFrame) -> DataFrame:
    """Per key: sum of counts, number of present counts and number of rows."""
    return K.partial_sums(rows, K.CATCH_KEYS)


def _null_safe_on(a: DataFrame, b: DataFrame) -> list[Column]:
    return [a[k].eqNullSafe(b[k]) for k in KEYS]


def _finish(sums: DataFrame) -> DataFrame:
    return sums.select(
        *KEYS, F.when(F.col("_present") == F.col("_rows"), F.col("_sum")).alias("SumOfCatchCount")
    )


def stream_clean_rows(stream: DataFrame, valid: DataFrame, cutover) -> DataFrame:
    """Report-profile cleaning of streamed catch rows (stream-static join to valid samples)."""
    flags = K.sample_cutover_flags(valid, cutover)
    kept = (
        K.salmon(stream)
        .select(*K.ROW_COLUMNS)
        .join(flags, "SampleID")
        .filter(~F.col("_pre") | K.in_set("MarkCode", C.UNMARKED_MARKS))
        .drop("_pre")
    )
    return K.clean_report_rows(kept)


def static_correction_sums(corrected: DataFrame, valid: DataFrame, cutover) -> DataFrame:
    flags = K.sample_cutover_flags(valid, cutover)
    rows = (
        corrected.withColumnRenamed("CWTCount", "Count")
        .select(*K.ROW_COLUMNS)
        .join(flags.filter(F.col("_pre")), "SampleID", "left_semi")
    )
    return _partial_sums(K.clean_report_rows(rows))


def _combine(stream_sums: DataFrame, static_sums: DataFrame) -> DataFrame:
    s = stream_sums.alias("s")
    c = static_sums.alias("c")
    joined = s.join(c, _null_safe_on(s, c), "left")
    return joined.select(
        *[F.col(f"s.{k}").alias(k) for k in KEYS],
        (F.coalesce(F.col("s._sum"), F.lit(0)) + F.coalesce(F.col("c._sum"), F.lit(0))).alias("_sum"),
        (F.col("s._present") + F.coalesce(F.col("c._present"), F.lit(0))).alias("_present"),
        (F.col("s._rows") + F.coalesce(F.col("c._rows"), F.lit(0))).alias("_rows"),
    )


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version of a versioned result table, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name[2:])
            best = n if best is None or n > best else best
    return None if best is None else f"{table}/v={best}"


def _version(table: str, n: int) -> str:
    return f"{table}/v={n}"


def _stored(df: DataFrame, path: str) -> DataFrame:
    """The table written to ``path`` and read back, so that each use of it reads its result instead of making it again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _samples_path(state_dir: str) -> str:
    return f"{state_dir}/valid_samples"


def run_catch_stream(
    spark: SparkSession,
    root: str,
    stream: DataFrame,
    state_dir: str,
    cfg: C.SurveyConfig = C.DEFAULT,
    on_batch: Callable[[DataFrame, DataFrame], None] | None = None,
) -> str:
    """Consumes every available file of ``stream`` into the keyed clean-catch table under ``state_dir``.

    ``on_batch`` gets the whole table and the changed rows after each batch. The valid
    samples, the sums of the corrections and the rows changed by the newest batch are
    kept beside the table. Returns the path of the result table's newest version.
    """
    samples = read_table(spark, root, "net_samples")
    stations = read_table(spark, root, "survey_stations")
    corrected = read_table(spark, root, "corrected_tags")
    valid = _stored(E.valid_samples(samples, stations, cfg), _samples_path(state_dir))
    table = f"{state_dir}/clean_catch"
    static = _stored(static_correction_sums(corrected, valid, cfg.cutover), f"{state_dir}/correction_sums")
    if latest_version(spark, table) is None:
        # Version 0 holds the corrected rows alone; stream batches start at version 1.
        _finish(static).write.mode("overwrite").parquet(_version(table, 0))

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = spark.read.parquet(_version(table, batch_id))
        changed = _stored(_finish(_combine(batch, static)), f"{state_dir}/changed")
        kept = previous.join(changed.select(*KEYS), _null_safe_on(previous, changed), "left_anti")
        out = _version(table, batch_id + 1)
        kept.unionByName(changed).write.mode("overwrite").parquet(out)
        if on_batch is not None:
            on_batch(spark.read.parquet(out), changed)

    query = (
        _partial_sums(stream_clean_rows(stream, valid, cfg.cutover))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_version(spark, table)


def state_folder(spark: SparkSession, root: str, out_root: str | None, name: str, cfg: C.SurveyConfig) -> str:
    """Folder with the progress of stream ``name`` over the files now in ``root``.

    It is that of the last run if all catch files known to it are unchanged and so
    are the other tables and settings, else a new one. The files are noted before
    they are read, so a stop at any time leaves no file that was read but not noted.
    """
    base = f"{(out_root or job_folder(spark, root)).rstrip('/')}/{name}"
    files = file_states(spark, root, "fish_catch")
    others = f"{input_state(spark, root, STATIC_TABLES)} {cfg!r}"
    run = 0
    if path_exists(spark, f"{base}/read_files/_SUCCESS"):
        known = spark.read.schema(READ_FILES).parquet(f"{base}/read_files").collect()
        same = all(r.others == others and (r.path is None or (r.path, r.size, r.changed) in set(files)) for r in known)
        run = known[0].run + (not same)
    noted = [(run, others, *file) for file in files] or [(run, others, None, None, None)]
    spark.createDataFrame(noted, READ_FILES).write.mode("overwrite").parquet(f"{base}/read_files")
    return f"{base}/run={run}"


def ingest_catch_stream(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """Streams the catch files of ``root`` into the cleaned, summed salmon catch table and returns it."""
    state = state_folder(spark, root, out_root, "catch_stream", cfg)
    path = run_catch_stream(spark, root, catch_stream(spark, root), state, cfg)
    return spark.read.parquet(path)


def steelhead_trawl_annual_from(
    counts: DataFrame, trawl: DataFrame, origins: list[str], years: list[int] | None = None
) -> DataFrame:
    """Steelhead trawl annual means of the given field years, or of all, from the origin counts of all trawl samples."""
    if years is not None:
        trawl = trawl.filter(F.col("FieldYear").isin(years))
    domain = counts.sparkSession.createDataFrame([(o,) for o in origins], "Origin string")
    eff = trawl.select("SampleID", "Volume", *sorted({c for lv in R.TRAWL_LEVELS for c in lv}))
    monthly = R.nested_means(eff, counts.select("SampleID", "Origin", "Count"), domain, ["Origin"], R.TRAWL_LEVELS)
    return R.annual_means(monthly.withColumn("OrganismCode", F.lit(C.STEELHEAD)),
                          ("FieldYear", "description", "OrganismCode", "Origin"))


def catch_stream_annual_means(
    spark: SparkSession, root: str, out_root: str | None = None, cfg: C.SurveyConfig = C.DEFAULT
) -> DataFrame:
    """Keeps steelhead trawl annual mean CPUE current while catch rows stream in.

    After each batch the field years whose steelhead catch it changed are rewritten
    in the result table (partitioned by FieldYear). All years are written at first,
    and again when an origin is seen for the first time, as each year has a row for it.
    """
    state = state_folder(spark, root, out_root, "catch_stream_annual", cfg)
    result = f"{state}/steelhead_trawl_annual_means"

    def refresh(clean: DataFrame, changed: DataFrame | None = None) -> None:
        trawl = E.trawl_effort(spark.read.parquet(_samples_path(state)))
        counts = O.steelhead_origin_counts(clean, trawl).persist()
        origins = sorted(r[0] for r in R.category_domain(counts, trawl).collect())
        years = None
        if changed is not None and path_exists(spark, f"{result}/_SUCCESS"):
            known = sorted(r[0] for r in spark.read.parquet(result).select("Origin").distinct().collect())
            if known == origins:
                rows = changed.filter(F.col("OrganismCode") == C.STEELHEAD).select("SampleID")
                touched = trawl.join(rows, "SampleID", "left_semi").select("FieldYear").distinct()
                years = [r[0] for r in touched.collect()]
        if years != []:
            (steelhead_trawl_annual_from(counts, trawl, origins, years)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("FieldYear").parquet(result))
        counts.unpersist()

    path = run_catch_stream(spark, root, catch_stream(spark, root), state, cfg, on_batch=refresh)
    if not path_exists(spark, f"{result}/_SUCCESS"):
        refresh(spark.read.parquet(path))
    return spark.read.parquet(result).select("FieldYear", "description", "OrganismCode", "Origin", "AvgCPUE")
