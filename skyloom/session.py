"""Session settings and shared storage locations.

All times in this library are UTC.  Parquet timestamps are written as
microsecond INT64 rather than the legacy INT96 encoding.  Durable outputs (runs,
warehouse tables, streaming checkpoints) live under one *lake* folder, which
must be shared storage on a cluster: the ``skyloom.lake.dir`` setting if present,
otherwise a ``skyloom`` folder below the session's checkpoint directory.  A
local-mode session with neither gets a fresh temporary folder, recorded in the
session so later jobs reuse it; a cluster session with neither is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

LAKE_CONF = "skyloom.lake.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipeline relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Rows that go to Python can hold long texts; a worker then takes few of them at a time.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    # Of a repeated key in a JSON object the last value counts, as in most JSON readers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder, as named by ``spark.checkpoint.dir``."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def lake_root(spark: SparkSession) -> str:
    """Root folder for durable outputs of this library."""
    explicit = spark.conf.get(LAKE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if base:
        return base.rstrip("/") + "/skyloom"
    if _is_local(spark):
        local = tempfile.mkdtemp(prefix="skyloom-lake-")
        spark.conf.set(LAKE_CONF, local)
        return local
    raise RuntimeError("No shared output folder: set 'skyloom.lake.dir' or spark.checkpoint.dir")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one independent run below the lake root."""
    return f"{lake_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def run_stamp(now: datetime | None = None) -> str:
    """UTC stamp used to name run datasets, e.g. ``20260309T101500Z``."""
    moment = now or datetime.now(timezone.utc)
    return moment.strftime("%Y%m%dT%H%M%SZ")
