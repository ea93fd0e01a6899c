"""Observation enrichment: speed units, aircraft class and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.lookups import class_of, region_of

# Statute miles per hour in one knot, as the pipeline has always converted.
MPH_PER_KNOT = 1.15078


def convert_speed(df: DataFrame, gs: str = "gs", out: str = "speed_mph") -> DataFrame:
    """Ground speed in mph from knots; null stays null."""
    return df.withColumn(out, F.col(gs) * F.lit(MPH_PER_KNOT))


def classify_type(df: DataFrame, type_code: str = "type_code",
                  out: str = "aircraft_type") -> DataFrame:
    """Aircraft class by exact type-code lookup, ``unknown`` otherwise."""
    return df.withColumn(out, class_of(F.col(type_code)))


def assign_region(df: DataFrame, lat: str = "lat", lon: str = "lon",
                  out: str = "region") -> DataFrame:
    """First inclusive region box holding the position, ``other`` otherwise."""
    return df.withColumn(out, region_of(F.col(lat), F.col(lon)))


def enrich(df: DataFrame) -> DataFrame:
    return assign_region(classify_type(convert_speed(df)))
