"""One scheduled refresh: landed files to warehouse reports, and its run metrics.

Order: validate (valid, rejected and quarantined outputs of one run), clean
(every validated run), load dimensions, load facts, then the three warehouse
reports, each written as a run dataset.  Counts for the run metrics come from
the written outputs, so no stage is recomputed to count it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyloom.operators import ordered, reports
from skyloom.operators.warehouse import Warehouse
from skyloom.plans import stages
from skyloom.sources import runs

METRICS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("files_loaded", T.LongType()),
    T.StructField("files_failed", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


@dataclass
class RefreshResult:
    lake: str
    validate_run: str
    clean_run: str
    warehouse: Warehouse
    metrics: DataFrame
    report_paths: dict[str, str]


def validate_metrics(spark: SparkSession, run_path: str) -> dict[str, int]:
    """Counts of one validation run, read from its written output."""
    checked = spark.read.schema(stages.CHECKED).parquet(run_path)
    row = checked.agg(
        F.count_distinct(F.when(F.col("status") != "quarantined", F.col("source_file"))).alias("files"),
        F.count_distinct(F.when((F.col("status") == "quarantined")
                                & (F.col("reason") != "not_snapshot_name"),
                                F.col("source_file"))).alias("failed"),
        F.count_if(F.col("status").isin("valid", "rejected")).alias("reports"),
        F.count_if(F.col("status") == "valid").alias("valid"),
    ).first()
    return {"files": row["files"], "failed": row["failed"], "reports": row["reports"],
            "valid": row["valid"]}


def refresh(spark: SparkSession, landing: DataFrame, lake: str, warehouse_root: str,
            as_of_ms: float, bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> RefreshResult:
    """Run validate, transform and load once; write the reports and run metrics."""
    validate_run = stages.run_validate(spark, landing, lake, as_of_ms)
    clean_run = stages.run_transform(spark, lake, bucket_ms)
    clean = stages.clean_of(spark, clean_run)
    warehouse = Warehouse(spark, warehouse_root)
    loaded = warehouse.load(clean)

    facts, dims = warehouse.facts(), warehouse.dim_aircraft()
    report_paths = {
        "aircraft_count_by_type": runs.write_run(reports.aircraft_count_by_type(dims).coalesce(1),
                                                 lake, "report_aircraft_by_type"),
        "avg_altitude_by_region": runs.write_run(reports.avg_altitude_by_region(facts).coalesce(1),
                                                 lake, "report_altitude_by_region"),
        "speed_stats_by_type": runs.write_run(reports.speed_stats_by_type(facts, dims).coalesce(1),
                                              lake, "report_speed_by_type"),
    }

    v = validate_metrics(spark, validate_run)
    n_valid = stages.all_validated(spark, lake).count()
    n_clean = clean.count()
    metrics = spark.createDataFrame([
        ("validate", v["files"], v["failed"], v["reports"], v["valid"]),
        ("transform", None, None, n_valid, n_clean),
        ("load", None, None, n_clean, loaded.new_facts),
    ], METRICS)
    metrics_path = runs.write_run(metrics.coalesce(1), lake, "run_metrics")
    return RefreshResult(lake, validate_run, clean_run, warehouse,
                         spark.read.schema(METRICS).parquet(metrics_path), report_paths)
