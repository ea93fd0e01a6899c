"""Reports over the star schema.

Aggregations pre-aggregate per aircraft before joining the aircraft
dimension, so a hot address is reduced to one row before it meets a join.
The row-level fact join broadcasts the dimension only after counting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.plans.sizing import broadcast_if_small

# Dimension rows that may be broadcast to every executor for a row-level join.
MAX_BROADCAST_DIM_ROWS = 2_000_000


def aircraft_count_by_type(dim_aircraft: DataFrame) -> DataFrame:
    """Aircraft (dimension rows, not observations) per class."""
    return dim_aircraft.groupBy("aircraft_type").agg(F.count(F.lit(1)).alias("n"))


def avg_altitude_by_region(facts: DataFrame) -> DataFrame:
    """Mean non-null altitude and row count per region."""
    return facts.groupBy("region").agg(F.avg("altitude").alias("avg_altitude"),
                                       F.count(F.lit(1)).alias("n_rows"))


def speed_stats_by_type(facts: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Min, max and observation-weighted mean speed per class (inner join on aircraft)."""
    per_aircraft = facts.groupBy("aircraft_id").agg(
        F.min("speed").alias("_min"), F.max("speed").alias("_max"),
        F.sum("speed").alias("_sum"), F.count("speed").alias("_n"))
    joined = per_aircraft.join(dim_aircraft.select("aircraft_id", "aircraft_type"),
                               "aircraft_id", "inner")
    return joined.groupBy("aircraft_type").agg(
        F.min("_min").alias("min_speed"), F.max("_max").alias("max_speed"),
        F.try_divide(F.sum("_sum"), F.sum("_n").cast("double")).alias("avg_speed"))


def fact_join_aircraft(facts: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Each fact row with its aircraft's registration, type code and class."""
    dim = broadcast_if_small(dim_aircraft.select("aircraft_id", "registration", "type_code",
                                                 "aircraft_type"), MAX_BROADCAST_DIM_ROWS)
    return facts.join(dim, "aircraft_id", "inner")


def activity_surges(facts: DataFrame, dim_aircraft: DataFrame, first_day: str, last_day: str,
                    baseline_days: int = 28) -> DataFrame:
    """How far each day's active aircraft per region and class are from the days before.

    Days without facts count as 0, both in the baseline and on the day itself,
    so a class that vanishes from a region shows too.  ``score`` is the
    distance from the baseline's mean in its standard deviations, null where
    the baseline never changes.
    """
    day = F.to_date("timestamp")
    seen = facts.where(day.between(F.date_sub(F.lit(first_day).cast("date"), baseline_days), F.lit(last_day).cast("date"))).select(
        "aircraft_id", "region", day.alias("seen_on")).distinct()
    classed = seen.join(dim_aircraft.select("aircraft_id", "aircraft_type"), "aircraft_id", "left")
    counts = classed.groupBy("region", "aircraft_type", "seen_on").agg(F.count_distinct("aircraft_id").alias("n"))
    judged = F.sequence(F.greatest(F.col("seen_on"), F.lit(first_day).cast("date")),
                        F.least(F.date_add("seen_on", baseline_days), F.lit(last_day).cast("date")))
    before = F.when(F.col("seen_on") < F.col("day"), F.col("n")).otherwise(0)
    sums = counts.withColumn("day", F.explode(judged)).groupBy("day", "region", "aircraft_type").agg(
        F.sum(F.when(F.col("seen_on") == F.col("day"), F.col("n")).otherwise(0)).alias("n_aircraft"),
        F.sum(before).alias("_sum"), F.sum(before * before).alias("_squares"))
    spread = F.lit(baseline_days) * F.col("_squares") - F.col("_sum") * F.col("_sum")  # whole numbers, so exactly 0 without change
    mean, sd = F.col("_sum") / baseline_days, F.sqrt(spread / (baseline_days * (baseline_days - 1)))
    return sums.select("day", "region", "aircraft_type", "n_aircraft", mean.alias("baseline_mean"), sd.alias("baseline_sd"),
                       F.try_divide(F.col("n_aircraft") - mean, sd).alias("score"))
