"""Which registration and type code every aircraft had, and when.

The aircraft dimension keeps the first values loaded.  Here, every value that a
track reports later begins a new period, and a fact gets the attributes of the
period that holds its time.  Both steps follow an aircraft's rows in buckets of
time, so an address shared by many aircraft doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.lookups import class_of
from skyloom.operators import ordered

ATTRIBUTES = ("registration", "type_code")
# Where the starting values stand in time: before every observation.
START = "0001-01-01 00:00:00"


def attribute_periods(clean: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """One row per aircraft and period in which neither attribute changes.

    An aircraft starts with its values in ``dim_aircraft``, or with nulls.  A
    reported value that differs from the one in force replaces it from then on;
    null means not reported and changes nothing.  ``valid_from`` is null for the
    starting values and ``valid_to`` for the last ones.
    """
    start = F.lit(START).cast("timestamp")
    reported = clean.where(F.coalesce(*ATTRIBUTES).isNotNull()).select(
        F.col("acft_ID").alias("aircraft_id"), "timestamp", *ATTRIBUTES)
    stored = dim_aircraft.select("aircraft_id", *ATTRIBUTES)
    first = (stored.unionByName(reported.select("aircraft_id").distinct().join(stored, "aircraft_id", "left_anti"), allowMissingColumns=True)
             .withColumn("timestamp", start))
    in_force = ordered.last_known(reported.unionByName(first), "aircraft_id", "timestamp", ATTRIBUTES)
    values = F.struct(*ATTRIBUTES)
    compared = ordered.previous_values(in_force.withColumn("_values", values), "aircraft_id", "timestamp", ["_values"])
    # The starting row has no row before it, and its own struct is never null.
    begun = compared.where(~F.col("_values").eqNullSafe(F.col("prev__values"))).select("aircraft_id", "timestamp", *ATTRIBUTES)
    # The next period's start is the previous one in reversed time.
    reversed_time = F.timestamp_micros(-F.unix_micros("timestamp"))
    following = ordered.previous_values(begun.withColumn("_reversed", reversed_time), "aircraft_id", "_reversed", ["timestamp"])
    return following.select(
        "aircraft_id", *ATTRIBUTES, class_of(F.col("type_code")).alias("aircraft_type"),
        F.when(F.col("timestamp") > start, F.col("timestamp")).alias("valid_from"), F.col("prev_timestamp").alias("valid_to"))


def attributes_at(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Every fact's key with the attributes of its aircraft at that time.

    A fact at the very time of a change has the new values.  An aircraft
    without a period has null attributes and an unknown class.
    """
    columns = [*ATTRIBUTES, "aircraft_type", "valid_from", "valid_to"]
    begins = periods.select("aircraft_id", F.coalesce("valid_from", F.lit(START).cast("timestamp")).alias("timestamp"),
                            F.lit(0).alias("_is_fact"), F.struct(*columns).alias("_period"))
    asked = facts.select("aircraft_id", "timestamp", F.lit(1).alias("_is_fact"), F.lit(None).cast(begins.schema["_period"].dataType).alias("_period"))
    found = ordered.last_known(begins.unionByName(asked), "aircraft_id", "timestamp", ["_period"], tie_break=["_is_fact"])
    out = found.where("_is_fact = 1").select("aircraft_id", "timestamp", *[F.col(f"_period.{c}").alias(c) for c in columns])
    return out.withColumn("aircraft_type", F.coalesce("aircraft_type", class_of(F.lit(None).cast("string"))))
