"""Routes between regions that many flights share, of any length.

A flight is reduced to the regions it visits, and equal flights to one row with
their number, so the search works on far fewer rows than there are flights.
Routes then grow by one region at a time.  A route can only be frequent if the
route without its last region is, so only those are extended, and every flight
remembers just how far it has flown each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.lookups import region_of
from skyloom.operators import ordered, physical_tracks
from skyloom.session import new_run_folder


def _merge_repeats(regions: Column) -> Column:
    """An array without the elements that equal the one before them."""
    return F.filter(regions, lambda region, i: (i == 0) | (region != F.get(regions, i - 1)))


def visited_regions(tracked: DataFrame, track: list[str]) -> DataFrame:
    """``regions`` of every track: those of its reports in order of time, lat and lon, repeats merged.

    Reports are merged hour by hour first, so a long track is never gathered whole.
    """
    hour = ordered.bucket_of(F.col("timestamp"), ordered.DEFAULT_BUCKET_MS)
    report = F.struct("timestamp", "lat", "lon", region_of(F.col("lat"), F.col("lon")).alias("region"))
    hourly = tracked.groupBy(*track, hour.alias("_hour")).agg(F.array_sort(F.collect_list(report)).alias("_reports"))
    merged = hourly.select(*track, "_hour", _merge_repeats(F.col("_reports.region")).alias("_regions"))
    whole = merged.groupBy(*track).agg(F.array_sort(F.collect_list(F.struct("_hour", "_regions"))).alias("_hours"))
    return whole.select(*track, _merge_repeats(F.flatten("_hours._regions")).alias("regions"))


def frequent_routes(flights: DataFrame, min_tracks: int = 2, min_share: float = 0.01) -> DataFrame:
    """Every route flown by at least ``min_tracks`` flights and that share of them.

    ``flights`` has one row per flight with its ``regions``.  Flights that stay
    in one region don't count.  A flight flies a route if it visits the route's
    regions in that order, with or without others in between.
    """
    spark = flights.sparkSession
    folder = new_run_folder(spark, "routes")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    alike = keep(flights.where(F.size(F.array_distinct("regions")) > 1).groupBy("regions").agg(F.count(F.lit(1)).alias("n")), "flights")
    total = alike.agg(F.sum("n")).first()[0] or 0
    least = max(min_tracks, min_share * total)

    def flown(grown: DataFrame) -> DataFrame:
        counts = grown.groupBy("route").agg(F.sum("n").alias("n_tracks")).where(F.col("n_tracks") >= least)
        return counts.select("route", F.size("route").alias("n_regions"), "n_tracks", (F.col("n_tracks") / F.lit(total)).alias("share"))

    # ``rest`` is what a flight still visits after having flown the route as early as possible.
    after = lambda place: F.slice("rest", F.array_position("rest", place).cast("int") + 1, F.size("rest"))
    begun = (alike.withColumnsRenamed({"regions": "rest"}).withColumn("_next", F.explode(F.array_distinct("rest")))
             .select(F.array("_next").alias("route"), after(F.col("_next")).alias("rest"), "n"))
    found, length = [flown(begun).limit(0)], 1
    while True:
        length += 1
        onward = F.array_remove(F.array_distinct("rest"), F.element_at("route", -1))
        grown = keep(begun.withColumn("_next", F.explode(onward)).select(
            F.concat("route", F.array("_next")).alias("route"), after(F.col("_next")).alias("rest"), "n")
            .groupBy("route", "rest").agg(F.sum("n").alias("n")), f"grown-{length}")
        frequent = keep(flown(grown), f"frequent-{length}")
        if frequent.isEmpty():
            break
        found.append(frequent)
        begun = grown.join(frequent.select("route"), "route", "left_semi")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every.withColumn("route", F.array_join("route", " > "))


def frequent_region_routes(validated: DataFrame) -> DataFrame:
    """Frequent routes of the physical tracks behind accepted reports."""
    track = [*physical_tracks.ALIKE, "start"]
    return frequent_routes(visited_regions(physical_tracks.physical_tracks(validated, details=False), track))
