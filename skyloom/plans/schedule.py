"""Scheduled refreshes: one run per landing day on one lake and one warehouse.

Each run has its own clock, the midnight that ends its day.  It validates the
files that have landed since the last complete run, accepts the earlier reports
that the last clock still called future, and then rebuilds the clean tracks from
the validated data of all runs.  So it works as a run over every file landed so
far, without parsing a file twice.  A stored fact always wins over a later one
with its key.

A run is complete once its entry in the refresh log is written.  If it stops
before, the next one covers its files again; repeating a run changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyloom.plans import refresh, stages
from skyloom.plans.refresh import RefreshResult
from skyloom.plans.sizing import broadcast_if_small
from skyloom.sources import runs
from skyloom.sources.snapshots import MAX_BROADCAST_REPEATED_NAMES

LOG_PREFIX = "refresh_log"
# The metrics of every complete run, by its day and clock.
LOG = T.StructType([T.StructField("day", T.DateType()), T.StructField("as_of_ms", T.LongType())]
                   + list(refresh.METRICS.fields))


def clock_ms(day: date) -> int:
    """The midnight (UTC) that ends ``day``, in epoch milliseconds."""
    midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)
    return int(midnight.timestamp()) * 1000


def refresh_log(spark: SparkSession, lake: str) -> DataFrame:
    """Metrics of every complete run below ``lake``; empty before the first."""
    try:
        return runs.read_runs(spark, lake, LOG_PREFIX, LOG)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], LOG)


def landing_days(landing: DataFrame) -> list[date]:
    """UTC dates on which a file landed for the first time, in order."""
    first = landing.groupBy("file_name").agg(F.to_date(F.min("landed_at")).alias("day"))
    return sorted(r.day for r in first.select("day").distinct().collect())


def files_landed_between(landing: DataFrame, since_ms: int, until_ms: int) -> DataFrame:
    """Landed files whose name was first listed from ``since_ms`` on and before ``until_ms``.

    Names are compared without their bodies, so only the rows that list an
    earlier file once more are looked up.
    """
    def at(ms: int) -> F.Column:
        return F.timestamp_millis(F.lit(ms))

    batch = landing.where((F.col("landed_at") >= at(since_ms)) & (F.col("landed_at") < at(until_ms)))
    earlier = landing.where(F.col("landed_at") < at(since_ms)).select("file_name")
    again = batch.select("file_name").distinct().join(earlier, "file_name", "left_semi")
    return batch.join(broadcast_if_small(again, MAX_BROADCAST_REPEATED_NAMES), "file_name", "left_anti")


def matured_reports(rejected: DataFrame, since_ms: int, as_of_ms: int) -> DataFrame:
    """Reports rejected only for lying in the future that a clock after ``since_ms`` accepts, as valid ones."""
    only_future = (F.size("reasons") == 1) & (F.col("reason") == "future_timestamp")
    due = (F.col("timestamp") > F.lit(float(since_ms))) & (F.col("timestamp") <= F.lit(float(as_of_ms)))
    return rejected.where(only_future & due).withColumns({
        "reason": F.lit(None).cast("string"), "reasons": F.lit(None).cast("array<string>"), "status": F.lit(stages.STATUS_VALID)})


def refresh_day(spark: SparkSession, landing: DataFrame, lake: str, warehouse_root: str, day: date) -> RefreshResult:
    """Run the refresh of ``day`` over all files landed by its end.

    Once a later day's run is complete, an earlier one can't be run any more:
    the validated data then holds reports that its clock doesn't accept.
    """
    as_of_ms = clock_ms(day)
    clocks = {r.as_of_ms for r in refresh_log(spark, lake).select("as_of_ms").distinct().collect()}
    if any(clock > as_of_ms for clock in clocks):
        raise ValueError(f"the refresh of a later day than {day} is complete")
    earlier = [clock for clock in clocks if clock < as_of_ms]
    if earlier:
        since_ms = max(earlier)
        files = files_landed_between(landing, since_ms, as_of_ms)
        matured = matured_reports(stages.all_rejected(spark, lake), since_ms, as_of_ms)
        runs.write_run(matured, lake, stages.VALIDATED_PREFIX, partition_by=["status"])
    else:
        files = landing.where(F.col("landed_at") < F.timestamp_millis(F.lit(as_of_ms)))
    result = refresh.refresh(spark, files, lake, warehouse_root, as_of_ms)
    entry = result.metrics.select(F.lit(day).alias("day"), F.lit(as_of_ms).cast("long").alias("as_of_ms"), "*")
    runs.write_run(entry.coalesce(1), lake, LOG_PREFIX)
    return result


def refresh_landed_days(spark: SparkSession, landing: DataFrame, lake: str, warehouse_root: str) -> list[RefreshResult]:
    """Run every landing day after the last complete run, in date order."""
    done = refresh_log(spark, lake).agg(F.max("day").alias("day")).first().day
    return [refresh_day(spark, landing, lake, warehouse_root, day)
            for day in landing_days(landing) if done is None or day > done]
