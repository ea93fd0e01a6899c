"""How many different aircraft were active, answered from small stored summaries.

For every day and region a HyperLogLog sketch of the aircraft is kept.  Its size
has a fixed limit, and merging sketches counts an aircraft once however many
days and regions saw it.  So any range of days is answered from the summaries
alone, and loading the same facts again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^16 registers: a standard error of 0.3 %, at most 64 KiB a sketch.
LG_K = 16


def daily_sketches(facts: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """One sketch of the active aircraft per UTC date and region."""
    return facts.groupBy(F.to_date("timestamp").alias("day"), "region").agg(F.hll_sketch_agg("aircraft_id", lg_k).alias("aircraft"))


def active_aircraft_by_range(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The estimated number of aircraft for every range of days between the two, by region.

    One row per range and region with a fact in it, and one with a null region
    for all regions together.

    A range is merged from the running unions of its region: all that end on one
    day are built from the latest day backwards, so a range costs one merge.
    """
    days = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    everywhere = days.groupBy("day").agg(F.hll_union_agg("aircraft").alias("aircraft")).withColumn("region", F.lit(None).cast("string"))
    every = days.select("day", "region", "aircraft").unionByName(everywhere)
    # Sketches in a range, taken by the range's last day; the running union grows by one day at a time.
    last = every.withColumn("to_day", F.explode(F.sequence("day", F.lit(last_day).cast("date"))))
    backwards = Window.partitionBy("region", "to_day").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    merged = last.select("region", "to_day", "day", F.hll_sketch_estimate(F.hll_union_agg("aircraft").over(backwards)).alias("n"),
                         F.lead("day").over(Window.partitionBy("region", "to_day").orderBy(F.col("day").desc())).alias("_earlier"))
    # A range that begins on a day without facts has the aircraft of the next day with some.
    begins = F.sequence(F.coalesce(F.date_add("_earlier", 1), F.lit(first_day).cast("date")), F.col("day"))
    return merged.select(F.explode(begins).alias("from_day"), "to_day", "region", F.col("n").cast("double").alias("n_aircraft_est"))
