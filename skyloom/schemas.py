"""Explicit schemas of the pipeline's tables."""

from __future__ import annotations

from pyspark.sql import types as T

LANDING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

_S, _D, _L, _B, _I, _TS = (T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(),
                           T.IntegerType(), T.TimestampType())


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


VALIDATED = _struct([
    ("source_file", _S), ("snapshot_ms", _D), ("report_pos", _I), ("acft_ID", _S),
    ("callsign", _S), ("registration", _S), ("type_code", _S), ("desc", _S), ("owner", _S),
    ("category", _S), ("lat", _D), ("lon", _D), ("position_source", _S), ("alt_baro", _L),
    ("on_ground", _B), ("geom_alt", _D), ("gs", _D), ("heading", _D), ("climb_rate", _D),
    ("timestamp", _D), ("seen", _D), ("seen_pos", _D), ("squawk", _S), ("emergency", _S),
])

CLEAN = _struct([
    ("acft_ID", _S), ("callsign", _S), ("registration", _S), ("type_code", _S), ("desc", _S),
    ("owner", _S), ("category", _S), ("lat", _D), ("lon", _D), ("position_source", _S),
    ("alt_baro", _L), ("on_ground", _B), ("geom_alt", _D), ("gs", _D), ("heading", _D),
    ("climb_rate", _D), ("timestamp", _TS), ("seen", _D), ("seen_pos", _D), ("squawk", _S),
    ("emergency", _S), ("time_delta_s", _L), ("computed_climb_rate_fpm", _D),
    ("acceleration_kts_per_s", _D), ("heading_change_deg", _D), ("speed_mph", _D),
    ("aircraft_type", _S), ("region", _S),
])

DIM_AIRCRAFT = _struct([
    ("aircraft_id", _S), ("registration", _S), ("type_code", _S), ("aircraft_type", _S),
])

DIM_LOCATION = _struct([("region", _S)])

FACT = _struct([
    ("aircraft_id", _S), ("region", _S), ("timestamp", _TS), ("lat", _D), ("lon", _D),
    ("altitude", _D), ("speed", _D), ("climb_rate", _D), ("acceleration", _D),
    ("heading_change", _D), ("on_ground", _B),
])

QUARANTINE = _struct([("file_name", _S), ("landed_at", _TS), ("reason", _S)])

REJECTED = T.StructType([
    T.StructField("source_file", _S), T.StructField("report_pos", _I),
    T.StructField("acft_ID", _S), T.StructField("reason", _S),
    T.StructField("reasons", T.ArrayType(_S)),
])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
