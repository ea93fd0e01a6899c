"""Report validation as column predicates.

Every rule is evaluated in one projection, so validating is a narrow stage
with no shuffle.  ``reasons`` lists the failed rules in precedence order and
``reason`` is the first; a rule whose input is missing is not evaluated (for
example, a report without an id is not also ``bad_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.text import is_hex_id

# Report rejection reasons in precedence order.
REJECT_REASONS = (
    "null_id", "no_position", "bad_lat", "bad_lon", "bad_altitude",
    "bad_speed", "bad_timestamp", "future_timestamp", "bad_id",
)

VALIDATED_COLUMNS = (
    "source_file", "snapshot_ms", "report_pos", "acft_ID", "callsign", "registration",
    "type_code", "desc", "owner", "category", "lat", "lon", "position_source", "alt_baro",
    "on_ground", "geom_alt", "gs", "heading", "climb_rate", "timestamp", "seen", "seen_pos",
    "squawk", "emergency",
)

REJECTED_COLUMNS = ("source_file", "report_pos", "acft_ID", "reason", "reasons")


def rule_failures(as_of_ms: float) -> list[tuple[str, Column]]:
    """(reason, failed) pairs over the columns of ``flatten_reports``."""
    has_id = F.col("acft_ID").isNotNull()
    has_pos = F.col("position_source").isNotNull()
    lat, lon, ts, gs = F.col("lat"), F.col("lon"), F.col("timestamp"), F.col("gs")
    return [
        ("null_id", ~has_id),
        ("no_position", ~has_pos),
        ("bad_lat", has_pos & ~F.coalesce(lat.between(-90, 90), F.lit(False))),
        ("bad_lon", has_pos & ~F.coalesce(lon.between(-180, 180), F.lit(False))),
        ("bad_altitude", F.col("_alt_bad")),
        ("bad_speed", F.col("_has_gs") & ~F.coalesce(gs >= 0, F.lit(False))),
        ("bad_timestamp", ~F.coalesce(ts > 0, F.lit(False))),
        ("future_timestamp", F.coalesce(ts > F.lit(float(as_of_ms)), F.lit(False))),
        ("bad_id", has_id & ~F.coalesce(is_hex_id(F.col("acft_ID")), F.lit(False))),
    ]


def with_reasons(flat: DataFrame, as_of_ms: float) -> DataFrame:
    """Add ``reasons`` (failed rules in order) and ``reason`` (the first, or null)."""
    flags = [F.when(failed, F.lit(name)) for name, failed in rule_failures(as_of_ms)]
    return (flat.withColumn("reasons", F.array_compact(F.array(*flags)))
            .withColumn("reason", F.try_element_at("reasons", F.lit(1))))


def valid_reports(checked: DataFrame) -> DataFrame:
    """Reports passing every rule, in the validated column layout."""
    return checked.where(F.col("reason").isNull()).select(*VALIDATED_COLUMNS)


def rejected_reports(checked: DataFrame) -> DataFrame:
    """Reports failing at least one rule, with every failed rule and the first."""
    return checked.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
