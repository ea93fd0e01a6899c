"""From validated reports to per-aircraft tracks with motion differences.

One shuffle on ``(acft_ID, time bucket)`` serves deduplication and the
previous-row differences (see :mod:`skyloom.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.time import instant_from_ms
from skyloom.operators import ordered

KEY = "acft_ID"
TS = "timestamp"
SURVIVOR_ORDER = ("snapshot_ms", "source_file", "report_pos")

DELTA_COLUMNS = ("time_delta_s", "computed_climb_rate_fpm", "acceleration_kts_per_s",
                 "heading_change_deg")


def normalize_timestamp(validated: DataFrame, source: str = "timestamp",
                        out: str = "timestamp") -> DataFrame:
    """Replace epoch-ms ``timestamp`` by its UTC instant truncated to whole ms."""
    return validated.withColumn(out, instant_from_ms(F.col(source)))


def dedupe_observations(normalized: DataFrame, bucket_ms: int = ordered.DEFAULT_BUCKET_MS,
                        keep_bucket: bool = False) -> DataFrame:
    """One row per (acft_ID, timestamp): the lowest (snapshot_ms, source_file, report_pos).

    Uses the same partitioning and ordering as the later difference windows,
    so deduplicating adds no shuffle and no sort of its own.
    """
    rows = ordered.with_bucket(normalized, TS, bucket_ms, KEY)
    w = ordered.bucket_window(KEY, [F.col(TS), *[F.col(c) for c in SURVIVOR_ORDER]])
    marked = rows.withColumn("_before", F.lag(TS).over(w))
    first = (marked.where(F.col("_before").isNull() | (F.col("_before") != F.col(TS)))
             .drop("_before"))
    return first if keep_bucket else first.drop(ordered.BUCKET)


def elapsed_seconds(ts: Column, prev_ts: Column) -> Column:
    """Whole seconds between two instants, truncated."""
    return F.floor((F.unix_millis(ts) - F.unix_millis(prev_ts)) / F.lit(1000)).cast("long")


def heading_turn(heading: Column, prev_heading: Column) -> Column:
    """Signed shortest turn in [-180, 180) degrees."""
    return F.pmod(heading - prev_heading + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def differences(prev_ts: Column, prev_alt: Column, prev_gs: Column,
                prev_heading: Column) -> list[Column]:
    """Elapsed seconds, climb rate, acceleration and turn against a previous row."""
    dt = elapsed_seconds(F.col(TS), prev_ts)
    return [
        dt.alias("time_delta_s"),
        F.try_divide((F.col("alt_baro") - prev_alt).cast("double"), dt / F.lit(60.0))
        .alias("computed_climb_rate_fpm"),
        F.try_divide(F.col("gs") - prev_gs, dt.cast("double")).alias("acceleration_kts_per_s"),
        heading_turn(F.col("heading"), prev_heading).alias("heading_change_deg"),
    ]


def dedupe_and_differences(normalized: DataFrame,
                           bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Deduplicate observations and add differences against each aircraft's previous row.

    Each row is compared with the aircraft's previous row in time; the first
    row, or a null operand, gives null.  Rates are null when less than a whole
    second elapsed, never infinite.
    """
    prev = ordered.dedupe_with_previous(normalized, KEY, TS, [TS, "alt_baro", "gs", "heading"],
                                        tie_break=SURVIVOR_ORDER, bucket_ms=bucket_ms)
    cols = differences(F.col("prev_timestamp"), F.col("prev_alt_baro"), F.col("prev_gs"),
                       F.col("prev_heading"))
    return prev.select("*", *cols).drop("prev_timestamp", "prev_alt_baro", "prev_gs",
                                        "prev_heading", ordered.BUCKET)


def add_differences(deduped: DataFrame, bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Differences over rows that are already one per (acft_ID, timestamp)."""
    return dedupe_and_differences(deduped, bucket_ms)


def sort_tracks(deduped: DataFrame, bucket_ms: int = ordered.DEFAULT_BUCKET_MS) -> DataFrame:
    """Observations in track order (acft_ID, then time) with a 1-based ``seq``."""
    numbered = ordered.global_sequence(deduped.select(KEY, TS), KEY, TS, "seq", bucket_ms)
    return numbered.select("seq", KEY, TS).orderBy("seq")

