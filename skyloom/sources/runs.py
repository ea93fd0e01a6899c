"""Run-stamped datasets: each run writes a new folder; readers see all runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyloom.session import run_stamp


def new_run_path(root: str, prefix: str) -> str:
    """``<root>/<prefix>_<UTC stamp>_<unique suffix>`` for a fresh run."""
    return f"{root.rstrip('/')}/{prefix}_{run_stamp()}_{uuid.uuid4().hex[:8]}"


def write_run(df: DataFrame, root: str, prefix: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new run dataset and return its path."""
    path = new_run_path(root, prefix)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_runs(spark: SparkSession, root: str, prefix: str, schema: T.StructType,
              subpath: str = "") -> DataFrame:
    """All runs named ``<prefix>_*`` below ``root`` as one table."""
    pattern = f"{root.rstrip('/')}/{prefix}_*{subpath}"
    return spark.read.schema(schema).parquet(pattern)
