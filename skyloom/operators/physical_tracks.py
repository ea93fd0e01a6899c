"""Physical tracks: telling apart the aircraft that share one address.

Several aircraft can broadcast one placeholder address at the same time, so a
report's predecessor in time is often another aircraft.  A report instead
continues the nearest earlier report of its address and type that it can have
come from: at most half an hour older and reachable at a plausible speed.  If
several are equally near, the latest holds.  A report without one starts a
track, and a track is a starting report with all that lead back to it.

* The reports of an address and type on one day are sorted by time, with the
  last half-hour of the day before, and each is compared with those just before
  it.  This takes one shuffle and also leads back to the day's starting reports.
  Days with very many reports are dealt out in pieces of three hours in the same
  shuffle, so what is shuffled grows with the reports and not with their pairs.
* Tracks that go on from another day or piece are led back by pointer doubling:
  every round halves the way back, and reports that have arrived take no further
  part.

Results of both are written below the lake, so a lost executor costs its
running tasks only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.geo import EARTH_RADIUS_NM
from skyloom.functions.text import strip_unicode
from skyloom.operators import tracks
from skyloom.plans.sizing import broadcast_if_small
from skyloom.session import new_run_folder

MAX_KNOTS = 1200.0
MAX_GAP_MS = 1_800_000
DAY_MS = 86_400_000
#: With more reports than this of an address and type on one day, the day is compared in pieces.
BUSY_REPORTS = 2_000
PIECE_MS = 3 * 3_600_000
#: Reports that a task compares at a time, besides the rest of the last day.
COMPARED_REPORTS = 50_000
MAX_BROADCAST_ROWS = 500_000

ALIKE = ["acft_ID", "type_key"]
PLACE = ["timestamp", "lat", "lon"]
REPORT = ALIKE + PLACE


def distinct_reports(validated: DataFrame, details: bool = True) -> DataFrame:
    """One row per address, time, position and type, with the first such report's details if wanted.

    ``type_key`` is the type code without case and outer white space; it is
    empty for a missing type and begins with ``=`` otherwise.
    """
    kind = F.coalesce(F.concat(F.lit("="), F.upper(strip_unicode(F.col("type_code")))), F.lit(""))
    reports = tracks.normalize_timestamp(validated).withColumn("type_key", kind)
    if not details:
        return reports.select(*REPORT).distinct()
    first = F.min_by(F.struct("callsign", "type_code", "alt_baro"), F.struct(*tracks.SURVIVOR_ORDER))
    return reports.groupBy(*REPORT).agg(first.alias("_first")).select(*REPORT, "_first.*")


def _latest_nearest(day: np.ndarray, ms: np.ndarray, lat: np.ndarray, lon: np.ndarray, own: np.ndarray,
                    max_knots: float, max_gap_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """For each ``own`` report the place of the one it continues, else its own, and the distance; sorted by day, time, lat and lon."""
    before, nearest = np.arange(len(ms)), np.full(len(ms), np.inf)
    phi, lmb = np.radians(lat), np.radians(lon)
    waiting, back = np.flatnonzero(own), 0
    while len(waiting):
        back += 1
        waiting = waiting[waiting >= back]
        waiting = waiting[(day[waiting - back] == day[waiting]) & (ms[waiting] - ms[waiting - back] <= max_gap_ms)]
        # Two places are at least as far apart as their latitudes, which spares most distances.
        apart = EARTH_RADIUS_NM * np.abs(phi[waiting] - phi[waiting - back])
        later = waiting[(apart <= nearest[waiting] + 1e-6) & (ms[waiting] > ms[waiting - back])]
        earlier = later - back
        a = np.sin((phi[later] - phi[earlier]) / 2) ** 2 + np.cos(phi[earlier]) * np.cos(phi[later]) * np.sin((lmb[later] - lmb[earlier]) / 2) ** 2
        far = 2 * EARTH_RADIUS_NM * np.arcsin(np.sqrt(np.clip(a, 0, 1)))
        # Of reports equally near the latest holds, and of several at that time the lowest lat and lon, which comes last.
        closer = (far < nearest[later]) | ((far == nearest[later]) & (ms[earlier] == ms[before[later]]))
        closer &= far / ((ms[later] - ms[earlier]) / 3_600_000.0) <= max_knots
        before[later[closer]], nearest[later[closer]] = earlier[closer], far[closer]
    return before, nearest


def _followed_back(max_knots: float, max_gap_ms: int):
    """Lead reports, sorted by address, type and part, back to the first one of their track that is at hand."""
    def followed(rows: pa.Table, day: np.ndarray) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ms = rows.column("_ms").to_numpy()
        own = rows.column("_own").to_numpy()
        before, nearest = _latest_nearest(day, ms, rows.column("lat").to_numpy(), rows.column("lon").to_numpy(), own, max_knots, max_gap_ms)
        first = before
        while (first[first] != first).any():
            first = first[first]
        continued = before != np.arange(len(before))
        knots = nearest / (np.where(continued, ms - ms[before], 1) / 3_600_000.0)
        start = rows.select(PLACE).take(pa.array(first)).to_struct_array().combine_chunks()
        found = rows.drop_columns(["_part", "_own", "_ms"]).append_column("start", start).append_column(
            "implied_knots", pa.array(knots, mask=~continued)).append_column("arrived", pa.array(own[first]))
        return found.filter(pa.array(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += len(batch)
            if not size or (batch is not None and size < COMPARED_REPORTS):
                continue
            rows = pa.Table.from_batches(held)
            changed = np.zeros(len(rows), dtype=bool)
            for column in [*ALIKE, "_part"]:
                codes = rows.column(column).combine_chunks().dictionary_encode().indices.to_numpy()
                changed[1:] |= codes[1:] != codes[:-1]
            day = np.cumsum(changed)
            whole = len(rows) if batch is None else int(np.searchsorted(day, day[-1]))
            if whole:
                yield from followed(rows.slice(0, whole), day[:whole]).to_batches()
            held = rows.slice(whole).to_batches()
            size = len(rows) - whole
    return run


def _dealt(reports: DataFrame, busy: DataFrame, max_gap_ms: int) -> DataFrame:
    """Reports by ``_part``, a day or a piece of a busy one, each also in the next part if reports there can continue it."""
    piece_ms = PIECE_MS if max_gap_ms <= PIECE_MS else DAY_MS
    at = F.col("_ms") + F.when(F.col("_own"), 0).otherwise(max_gap_ms)
    day, piece = F.floor(at / F.lit(DAY_MS)), F.floor(at / F.lit(piece_ms))
    crosses = F.floor(F.col("_ms") / F.lit(piece_ms)) != F.floor((F.col("_ms") + max_gap_ms) / F.lit(piece_ms))
    copies = reports.withColumn("_ms", F.unix_millis("timestamp")).withColumn("_own", F.explode(
        F.when(crosses, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    marked = copies.withColumn("_day", day).join(busy.withColumn("_busy", F.lit(True)), [*ALIKE, "_day"], "left")
    first_piece = F.floor(F.col("_day") * F.lit(DAY_MS) / F.lit(piece_ms))
    elsewhere = F.col("_busy").isNotNull() | (F.col("_day") != F.floor(F.col("_ms") / F.lit(DAY_MS)))
    return marked.where(F.col("_own") | elsewhere).select(
        *reports.columns, "_ms", "_own", F.when(F.col("_busy"), piece).otherwise(first_piece).alias("_part"))


def physical_tracks(validated: DataFrame, max_knots: float = MAX_KNOTS,
                    max_gap_ms: int = MAX_GAP_MS, details: bool = True) -> DataFrame:
    """Every distinct report with the starting report of its physical track.

    Returns the columns of :func:`distinct_reports`, ``start`` (time, lat and
    lon of the starting report) and ``implied_knots``, the speed from the
    report that it continues, null at a start.
    """
    spark = validated.sparkSession
    folder = new_run_folder(spark, "physical-tracks")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    reports = keep(distinct_reports(validated, details), "reports")
    day = F.floor(F.unix_millis("timestamp") / F.lit(DAY_MS)).alias("_day")
    busy = keep(reports.groupBy(*ALIKE, day).count().where(F.col("count") > BUSY_REPORTS).select(*ALIKE, "_day"), "busy")
    schema = reports.select("*", F.struct(*PLACE).alias("start"), F.lit(None).cast("double").alias("implied_knots"), F.lit(True).alias("arrived")).schema
    part = [*ALIKE, "_part"]
    links = keep(_dealt(reports, broadcast_if_small(busy, MAX_BROADCAST_ROWS), max_gap_ms).repartition(*part).sortWithinPartitions(
        *part, *PLACE).mapInArrow(_followed_back(max_knots, max_gap_ms), schema), "links")

    # Only reports that others lead back to are followed on.
    passed = links.where("NOT arrived").select(*ALIKE, "start").distinct().select(*ALIKE, "start.*")
    way = keep(links.join(broadcast_if_small(keep(passed, "passed"), MAX_BROADCAST_ROWS), REPORT, "left_semi").select(*REPORT, "start", "arrived"), "way-0")
    settled, moving, number = [way.where("arrived").drop("arrived")], way.where("NOT arrived").drop("arrived"), 0
    while not moving.isEmpty():
        number += 1
        there = reduce(DataFrame.unionByName, [s.withColumn("arrived", F.lit(True)) for s in settled]
                       + [moving.withColumn("arrived", F.lit(False))])
        there = there.select(*ALIKE, F.struct(*PLACE).alias("start"), F.col("start").alias("next"), "arrived")
        moved = keep(moving.join(there, [*ALIKE, "start"]).select(*REPORT, F.col("next").alias("start"), "arrived"), f"way-{number}")
        settled.append(moved.where("arrived").drop("arrived"))
        moving = moved.where("NOT arrived").drop("arrived")

    ends = reduce(DataFrame.unionByName, settled).select(*ALIKE, F.struct(*PLACE).alias("start"), F.col("start").alias("_end"))
    onward = links.where("NOT arrived").join(ends, [*ALIKE, "start"]).withColumn("start", F.col("_end"))
    columns = [*reports.columns, "start", "implied_knots"]
    return links.where("arrived").select(*columns).unionByName(onward.select(*columns))


def separate_tracks(validated: DataFrame, max_knots: float = MAX_KNOTS,
                    max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Assign every distinct report of each address to a physical track.

    ``track_no`` counts an address's tracks from 1 by UTC day of their start;
    ``track_id`` joins address, that day and the number.
    """
    found = physical_tracks(validated, max_knots, max_gap_ms)
    day = F.to_date("start.timestamp")
    in_order = Window.partitionBy("acft_ID", day).orderBy("start", "type_key")
    numbers = found.where(F.col("start") == F.struct(*PLACE)).select(
        *ALIKE, "start", F.row_number().over(in_order).alias("track_no"))
    track_id = F.concat_ws("/", "acft_ID", day.cast("string"), F.col("track_no").cast("string"))
    return found.join(numbers, [*ALIKE, "start"]).select(
        "acft_ID", "timestamp", "callsign", "type_code", "lat", "lon", "alt_baro", "implied_knots",
        F.col("start.timestamp").alias("track_start"), "track_no", track_id.alias("track_id"))


def track_shares(validated: DataFrame) -> DataFrame:
    """Per address, UTC day and physical track: the day's number of tracks, and the track's reports and share."""
    found = physical_tracks(validated, details=False)
    daily = found.groupBy("acft_ID", F.to_date("timestamp").alias("day"), "type_key", "start").agg(
        F.min(F.struct(*PLACE)).alias("_first"), F.count(F.lit(1)).alias("n_reports"))
    whole = Window.partitionBy("acft_ID", "day")
    return daily.select(
        "acft_ID", "day", F.row_number().over(whole.orderBy("_first", "type_key")).alias("track_no"),
        F.count(F.lit(1)).over(whole).alias("n_tracks"), "n_reports",
        (F.col("n_reports") / F.sum("n_reports").over(whole)).alias("share"))
