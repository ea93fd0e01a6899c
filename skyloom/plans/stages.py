"""The pipeline's stages as jobs over a lake folder.

* **validate** reads a landing table, parses each distinct file once and writes
  one run dataset ``validated_aircraft_<stamp>`` partitioned by ``status``:
  ``valid`` reports, ``rejected`` reports with their reasons, and
  ``quarantined`` files with theirs.  It is a single narrow job: scan, parse,
  unnest, check, write.
* **transform** reads every validated run as one table and writes the clean
  track table ``clean_aircraft_<stamp>``.  Overlapping runs collapse in
  deduplication, so rerunning over them gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from skyloom import schemas
from skyloom.operators import enrich, ordered, quality, tracks
from skyloom.operators.normalize import flatten_reports
from skyloom.sources import runs
from skyloom.sources.snapshots import classify_files, distinct_files

VALIDATED_PREFIX = "validated_aircraft"
CLEAN_PREFIX = "clean_aircraft"

STATUS_VALID, STATUS_REJECTED, STATUS_QUARANTINED = "valid", "rejected", "quarantined"
# A read snapshot whose report array is empty leaves one row with this status,
# so the run still records that the file was read.
STATUS_NO_REPORTS = "no_reports"

CHECKED = T.StructType(
    [T.StructField("landed_at", T.TimestampType())]
    + list(schemas.VALIDATED.fields)
    + [T.StructField("reason", T.StringType()),
       T.StructField("reasons", T.ArrayType(T.StringType())),
       T.StructField("status", T.StringType())]
)


def checked_reports(landing: DataFrame, as_of_ms: float) -> DataFrame:
    """Every report of every readable file with its status, plus one row per quarantined file.

    ``status`` is ``valid``, ``rejected``, ``quarantined``, or ``no_reports``
    for a read file with an empty report array; ``reason`` is the report's
    primary reason or the file's quarantine reason.
    """
    files = classify_files(distinct_files(landing))
    unnested = files.select(
        F.col("file_name").alias("source_file"), "landed_at", "snapshot_ms",
        F.col("reason").alias("_file_reason"),
        F.posexplode_outer("ac").alias("report_pos", "report"),
    )
    unnested = unnested.withColumn("report_pos", F.col("report_pos").cast("int"))
    flat = flatten_reports(unnested, keep=("_file_reason",))
    checked = quality.with_reasons(flat, as_of_ms)
    quarantined = F.col("_file_reason").isNotNull()
    no_report = ~quarantined & F.col("report_pos").isNull()
    status = (F.when(quarantined, F.lit(STATUS_QUARANTINED))
              .when(no_report, F.lit(STATUS_NO_REPORTS))
              .when(F.col("reason").isNull(), F.lit(STATUS_VALID))
              .otherwise(F.lit(STATUS_REJECTED)))
    return checked.select(
        "landed_at",
        *[c for c in schemas.names(schemas.VALIDATED)],
        F.when(~no_report, F.coalesce("_file_reason", "reason")).alias("reason"),
        F.when(~quarantined & ~no_report, F.col("reasons")).alias("reasons"),
        status.alias("status"),
    )


def run_validate(spark: SparkSession, landing: DataFrame, lake: str, as_of_ms: float) -> str:
    """Write one validation run below ``lake``; returns the run folder."""
    return runs.write_run(checked_reports(landing, as_of_ms), lake, VALIDATED_PREFIX,
                          partition_by=["status"])


def _read_status(spark: SparkSession, run_pattern: str, status: str) -> DataFrame:
    return spark.read.schema(CHECKED).parquet(run_pattern).where(F.col("status") == status)


def validated_of(spark: SparkSession, run_path: str) -> DataFrame:
    """Valid reports of one run, in the validated layout."""
    return _read_status(spark, run_path, STATUS_VALID).select(*schemas.names(schemas.VALIDATED))


def validated_with_landing(spark: SparkSession, run_path: str) -> DataFrame:
    """Valid reports of one run with their file's landing time."""
    return _read_status(spark, run_path, STATUS_VALID).select(
        "landed_at", *schemas.names(schemas.VALIDATED))


def rejected_of(spark: SparkSession, run_path: str) -> DataFrame:
    return _read_status(spark, run_path, STATUS_REJECTED).select(*schemas.names(schemas.REJECTED))


def quarantined_of(spark: SparkSession, run_path: str) -> DataFrame:
    return (_read_status(spark, run_path, STATUS_QUARANTINED)
            .select(F.col("source_file").alias("file_name"), "landed_at", "reason"))


def _of_every_run(spark: SparkSession, lake: str, status: str, schema: T.StructType) -> DataFrame:
    """Rows with ``status`` of every validation run below ``lake`` as one table.

    No such row in any run gives an empty table; no run at all is an error.
    """
    try:
        return runs.read_runs(spark, lake, VALIDATED_PREFIX, schema, f"/status={status}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return runs.read_runs(spark, lake, VALIDATED_PREFIX, schema, "/*").limit(0)


def all_validated(spark: SparkSession, lake: str) -> DataFrame:
    """Valid reports of every validation run below ``lake``; empty if no run has any."""
    return _of_every_run(spark, lake, STATUS_VALID, schemas.VALIDATED)


def all_rejected(spark: SparkSession, lake: str) -> DataFrame:
    """Rejected reports of every validation run with all their fields, as far as they could be read."""
    return _of_every_run(spark, lake, STATUS_REJECTED, T.StructType(CHECKED.fields[:-1]))


def clean_tracks(validated: DataFrame, bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Validated reports to one row per (acft_ID, timestamp) with differences and labels."""
    normalized = tracks.normalize_timestamp(validated)
    with_deltas = tracks.dedupe_and_differences(normalized, bucket_ms)
    return enrich.enrich(with_deltas).select(*schemas.names(schemas.CLEAN))


def run_transform(spark: SparkSession, lake: str,
                  bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> str:
    """Write a clean run from every validated run below ``lake``; returns its path."""
    clean = clean_tracks(all_validated(spark, lake), bucket_ms)
    return runs.write_run(clean, lake, CLEAN_PREFIX, sort_within=["acft_ID", "timestamp"])


def clean_of(spark: SparkSession, run_path: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN).parquet(run_path)

