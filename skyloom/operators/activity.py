"""Analytics over clean tracks: counts, movements, segments, pairs and rankings.

Everything that looks at an aircraft's previous observation goes through
:mod:`skyloom.operators.ordered`, so a shared address holding a large share of
all reports is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.geo import EARTH_RADIUS_NM, great_circle_nm, unit_vector
from skyloom.operators import ordered

KEY, TS = "acft_ID", "timestamp"

LEG_GAP_MS = 1_800_000
SEGMENT_GAP_MS = 1_800_000
COVERAGE_GAP_MS = 3_600_000
JUMP_SPEED_KNOTS = 1200.0
LOITER_TURN_DEG = 720.0
LATE_FILE_MS = 3_600_000
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def elapsed_ms(ts: Column, prev_ts: Column) -> Column:
    return F.unix_millis(ts) - F.unix_millis(prev_ts)


def with_previous(clean: DataFrame, columns: list[str], k: int = 1,
                  keep_bucket: bool = False) -> DataFrame:
    """Clean rows with the aircraft's previous row's ``columns`` as ``prev_*``."""
    return ordered.previous_values(clean, KEY, TS, columns, k=k, keep_bucket=keep_bucket)


# -- simple aggregates ------------------------------------------------------------

def position_source_mix(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("region", "position_source").agg(F.count(F.lit(1)).alias("n"))
    per_region = Window.partitionBy("region")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_region))


def altitude_band_histogram(clean: DataFrame, band_ft: int = 5000) -> DataFrame:
    band = (F.floor(F.col("alt_baro") / F.lit(band_ft)) * F.lit(band_ft)).cast("long")
    return (clean.where(F.col("alt_baro").isNotNull())
            .groupBy("aircraft_type", band.alias("band_ft"))
            .agg(F.count(F.lit(1)).alias("n")))


def speed_percentiles_by_type(clean: DataFrame) -> DataFrame:
    """Exact percentiles with linear interpolation between neighbouring values."""
    speeds = clean.where(F.col("speed_mph").isNotNull())
    return speeds.groupBy("aircraft_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("speed_mph", F.lit(0.5)).alias("p50"),
        F.percentile("speed_mph", F.lit(0.9)).alias("p90"),
        F.percentile("speed_mph", F.lit(0.99)).alias("p99"))


def approx_altitude_quantiles_by_region(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile altitude from mergeable sketches; rank error below 1/accuracy."""
    q = F.percentile_approx("alt_baro", [0.5, 0.9], accuracy)
    return (clean.where(F.col("alt_baro").isNotNull())
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("region", "n", F.col("_q")[0].cast("double").alias("q50"),
                    F.col("_q")[1].cast("double").alias("q90")))


def approx_distinct_aircraft_by_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per UTC day, and exact row counts."""
    return (clean.groupBy(F.to_date(TS).alias("day"))
            .agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("n_aircraft_est"),
                 F.count(F.lit(1)).alias("n_obs")))


def hourly_active_aircraft(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(F.date_trunc("hour", TS).alias("hour"), "region")
            .agg(F.count_distinct(KEY).alias("n_aircraft"), F.count(F.lit(1)).alias("n_obs")))


def daily_class_region_counts(clean: DataFrame) -> DataFrame:
    """Counts per (day, class, region), class subtotals and daily totals."""
    rolled = (clean.withColumn("day", F.to_date(TS))
              .rollup("day", "aircraft_type", "region")
              .agg(F.count(F.lit(1)).alias("n_obs"), F.count_distinct(KEY).alias("n_aircraft"),
                   F.grouping_id().alias("_level")))
    return (rolled.where(F.col("_level") < 7)
            .select("day", "aircraft_type", "region", "n_obs", "n_aircraft"))


def emergency_squawk_events(clean: DataFrame) -> DataFrame:
    squawk = F.col("squawk").isin(*EMERGENCY_SQUAWKS)
    status = F.col("emergency").isNotNull() & (F.col("emergency") != F.lit("none"))
    return (clean.where(F.coalesce(squawk, F.lit(False)) | F.coalesce(status, F.lit(False)))
            .select(KEY, TS, "squawk", "emergency", "callsign", "lat", "lon", "region"))


def sample_observations(clean: DataFrame, fraction: float = 0.01, seed: int = 20260309) -> DataFrame:
    """Each clean row kept independently with probability ``fraction``."""
    return clean.sample(withReplacement=False, fraction=fraction, seed=seed)


def top_fastest_aircraft(clean: DataFrame, k: int = 10) -> DataFrame:
    """Aircraft with the highest observed speed; class from the earliest row at that speed."""
    best = F.max_by(F.struct("speed_mph", (-F.unix_micros(TS)).alias("_t"), "aircraft_type"),
                    F.struct("speed_mph", (-F.unix_micros(TS)).alias("_t")))
    per_aircraft = (clean.where(F.col("speed_mph").isNotNull())
                    .groupBy(KEY).agg(best.alias("_b"))
                    .select(KEY, F.col("_b.speed_mph").alias("max_speed_mph"),
                            F.col("_b.aircraft_type").alias("aircraft_type")))
    order = [F.col("max_speed_mph").desc(), F.col(KEY).asc()]
    top = per_aircraft.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      KEY, "max_speed_mph", "aircraft_type")


def busiest_aircraft(clean: DataFrame, k: int = 10) -> DataFrame:
    per_aircraft = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_obs"),
                                          F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"))
    order = [F.col("n_obs").desc(), F.col(KEY).asc()]
    top = per_aircraft.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      KEY, "n_obs", "first_ts", "last_ts")


# -- consecutive observations ---------------------------------------------------------

def distance_flown_per_day(clean: DataFrame, max_gap_ms: int = LEG_GAP_MS) -> DataFrame:
    rows = with_previous(clean.select(KEY, TS, "lat", "lon"), [TS, "lat", "lon"])
    legs = rows.where(elapsed_ms(F.col(TS), F.col("prev_timestamp")) <= max_gap_ms)
    dist = great_circle_nm(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return (legs.groupBy(KEY, F.to_date(TS).alias("day"))
            .agg(F.sum(dist).alias("distance_nm"), F.count(F.lit(1)).alias("n_legs")))


def coverage_gaps(clean: DataFrame, min_gap_ms: int = COVERAGE_GAP_MS) -> DataFrame:
    rows = with_previous(clean.select(KEY, TS, "region"), [TS, "region"])
    gap = elapsed_ms(F.col(TS), F.col("prev_timestamp"))
    return (rows.where(gap > min_gap_ms)
            .select(KEY, F.col("prev_timestamp").alias("gap_start"), F.col(TS).alias("gap_end"),
                    F.floor(gap / F.lit(1000)).cast("long").alias("gap_s"),
                    F.col("prev_region").alias("region_before"),
                    F.col("region").alias("region_after")))


def shared_address_suspects(clean: DataFrame, jump_knots: float = JUMP_SPEED_KNOTS) -> DataFrame:
    rows = with_previous(clean.select(KEY, TS, "lat", "lon"), [TS, "lat", "lon"])
    pairs = rows.where(F.col("prev_timestamp").isNotNull())
    dist = great_circle_nm(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    hours = elapsed_ms(F.col(TS), F.col("prev_timestamp")) / F.lit(3_600_000.0)
    jump = F.coalesce(F.try_divide(dist, hours) > F.lit(jump_knots), F.lit(False))
    per_aircraft = pairs.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_pairs"),
                                          F.count_if(jump).alias("n_jumps"))
    return (per_aircraft.where(F.col("n_jumps") > 0)
            .withColumn("jump_share", F.col("n_jumps") / F.col("n_pairs")))


def takeoff_landing_events(clean: DataFrame) -> DataFrame:
    rows = with_previous(clean.select(KEY, TS, "on_ground", "region", "lat", "lon"), ["on_ground"])
    changed = F.col("prev_on_ground").isNotNull() & (F.col("prev_on_ground") != F.col("on_ground"))
    event = F.when(F.col("on_ground"), F.lit("landing")).otherwise(F.lit("takeoff"))
    return rows.where(changed).select(KEY, TS, event.alias("event"), "region", "lat", "lon")


def region_transitions(clean: DataFrame) -> DataFrame:
    rows = with_previous(clean.select(KEY, TS, "region"), ["region"])
    moves = rows.where(F.col("prev_region").isNotNull() & (F.col("prev_region") != F.col("region")))
    return (moves.groupBy(F.col("prev_region").alias("from_region"),
                          F.col("region").alias("to_region"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(KEY).alias("n_aircraft")))


def callsign_changes(clean: DataFrame) -> DataFrame:
    counted = clean.where(F.col("callsign").isNotNull() & (F.col("callsign") != F.lit("")))
    rows = with_previous(counted.select(KEY, TS, "callsign"), ["callsign"])
    return (rows.where(F.col("prev_callsign").isNotNull()
                       & (F.col("prev_callsign") != F.col("callsign")))
            .select(KEY, TS, F.col("prev_callsign").alias("old_callsign"),
                    F.col("callsign").alias("new_callsign")))


def segment_rows(clean: DataFrame, max_gap_ms: int = SEGMENT_GAP_MS,
                 columns: tuple[str, ...] = ("alt_baro", "region", "heading_change_deg")) -> DataFrame:
    """Clean rows with ``segment_no`` (from 1 per aircraft) and ``segment_start`` flag.

    Segment numbers come from :func:`segment_buckets` and are joined back on
    (aircraft, bucket), so the rows are shuffled once, spread by bucket.
    """
    rows = ordered.with_bucket(clean.select(KEY, TS, *columns), TS, max_gap_ms, KEY)
    numbers = segment_buckets(clean, max_gap_ms).select(
        KEY, ordered.BUCKET, "segment_no", "_start", "_first")
    joined = rows.join(numbers, [KEY, ordered.BUCKET], "inner")
    start = F.col("_start") & (F.col(TS) == F.col("_first"))
    return joined.select(KEY, TS, *columns, "segment_no", start.alias("segment_start"))


def segment_buckets(clean: DataFrame, max_gap_ms: int = SEGMENT_GAP_MS) -> DataFrame:
    """Per (aircraft, time bucket) summaries with the segment each bucket belongs to.

    Buckets are exactly ``max_gap_ms`` wide, so two rows in one bucket are
    always closer than the gap: a segment can only start at a bucket's first
    row, when the previous non-empty bucket ended more than the gap earlier.
    Everything here is an aggregate that combines map-side, followed by a
    window over the (few) buckets of each aircraft; rows are never shuffled
    whole, and a hot address costs one summary row per bucket.  Turns are
    decimals, so that one can be taken out of a sum exactly.
    """
    rows = ordered.with_bucket(clean, TS, max_gap_ms, KEY)
    turn = F.abs("heading_change_deg").cast("decimal(28,12)")
    summary = rows.groupBy(KEY, ordered.BUCKET).agg(
        F.min(TS).alias("_first"), F.max(TS).alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.max("alt_baro").alias("_max_alt"),
        F.collect_set("region").alias("_regions"),
        F.sum(turn).alias("_turn"),
        F.min_by(turn, TS).alias("_first_turn"),
        F.min_by("region", TS).alias("_first_region"))
    w = Window.partitionBy(KEY).orderBy(ordered.BUCKET)
    prev_last = F.lag("_last").over(w)
    start = prev_last.isNull() | (elapsed_ms(F.col("_first"), prev_last) > max_gap_ms)
    flagged = summary.withColumn("_start", start)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("segment_no",
                              F.sum(F.col("_start").cast("int")).over(running).cast("int"))


def flight_segments(clean: DataFrame, max_gap_ms: int = SEGMENT_GAP_MS) -> DataFrame:
    seg = segment_buckets(clean, max_gap_ms)
    return seg.groupBy(KEY, "segment_no").agg(
        F.min("_first").alias("start_ts"), F.max("_last").alias("end_ts"),
        F.sum("_n").alias("n_obs"), F.max("_max_alt").alias("max_alt"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_regions")))).alias("n_regions"))


def loiter_segments(clean: DataFrame, min_turn: float = LOITER_TURN_DEG,
                    max_gap_ms: int = SEGMENT_GAP_MS) -> DataFrame:
    """Segments whose total absolute turn, first row excluded, is at least ``min_turn``."""
    seg = segment_buckets(clean, max_gap_ms)
    first_turn = F.when(F.col("_start"), F.col("_first_turn"))
    per_segment = seg.groupBy(KEY, "segment_no").agg(
        F.min("_first").alias("start_ts"), F.max("_last").alias("end_ts"),
        (F.coalesce(F.sum("_turn"), F.lit(0)) - F.coalesce(F.sum(first_turn), F.lit(0))).cast("double").alias("total_turn"),
        F.min_by("_first_region", "_first").alias("region"))
    return per_segment.where(F.col("total_turn") >= min_turn).select(
        KEY, "segment_no", "start_ts", "end_ts", "total_turn", "region")


def segment_features(clean: DataFrame, max_gap_ms: int = SEGMENT_GAP_MS) -> DataFrame:
    """Motion features of every flight segment.

    ``distance_nm`` sums the legs between consecutive rows and
    ``displacement_nm`` is the straight way from the first row to the last.
    Turn, climb and acceleration leave out a segment's first row, whose
    differences reach back into the segment before.  Sums over nothing are 0,
    other features over nothing null.
    """
    legs = with_previous(clean.select(KEY, TS, "lat", "lon", "alt_baro", "heading_change_deg",
                                      "computed_climb_rate_fpm", "acceleration_kts_per_s", "speed_mph",
                                      "on_ground", "aircraft_type", "region"), ["lat", "lon"])
    numbers = segment_buckets(clean, max_gap_ms).select(KEY, ordered.BUCKET, "segment_no", "_start", "_first")
    seg = ordered.with_bucket(legs, TS, max_gap_ms, KEY).join(numbers, [KEY, ordered.BUCKET])
    inner = ~(F.col("_start") & (F.col(TS) == F.col("_first")))
    leg = great_circle_nm(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    first = F.min_by(F.struct("lat", "lon", "aircraft_type", "region"), TS)
    altitude = F.when(F.col("on_ground"), F.lit(0)).otherwise(F.col("alt_baro"))
    feats = seg.groupBy(KEY, "segment_no").agg(
        F.min(TS).alias("start_ts"), F.max(TS).alias("end_ts"), F.count(F.lit(1)).alias("n_obs"),
        F.coalesce(F.sum(F.when(inner, leg)), F.lit(0.0)).alias("distance_nm"),
        first.alias("_a"), F.max_by(F.struct("lat", "lon"), TS).alias("_z"),
        F.coalesce(F.sum(F.when(inner, F.abs("heading_change_deg"))), F.lit(0.0)).alias("total_turn"),
        F.max(F.when(inner, F.abs("computed_climb_rate_fpm"))).alias("max_climb"),
        F.max(F.when(inner, F.abs("acceleration_kts_per_s"))).alias("max_acceleration"),
        F.avg("speed_mph").alias("mean_speed"), F.stddev_samp("speed_mph").alias("speed_variability"),
        F.min(altitude).cast("long").alias("min_alt"), F.avg(altitude).alias("mean_alt"),
        F.max(altitude).cast("long").alias("max_alt"),
        F.avg(F.coalesce("on_ground", F.lit(False)).cast("double")).alias("ground_share"))
    duration = elapsed_ms(F.col("end_ts"), F.col("start_ts")) / F.lit(1000.0)
    displacement = great_circle_nm(F.col("_a.lat"), F.col("_a.lon"), F.col("_z.lat"), F.col("_z.lon"))
    return feats.select(
        KEY, "segment_no", "start_ts", "end_ts", "n_obs", duration.alias("duration_s"), "distance_nm",
        displacement.alias("displacement_nm"), "total_turn", "max_climb", "max_acceleration", "mean_speed",
        "speed_variability", "min_alt", "mean_alt", "max_alt", "ground_share", "_a.aircraft_type", "_a.region")


# -- pairs of aircraft ----------------------------------------------------------

def formation_pairs(clean: DataFrame, max_nm: float = 5.0, max_alt_ft: float = 1000.0,
                    cell_factor: float = 4.0, radius_nm: float = EARTH_RADIUS_NM) -> DataFrame:
    """Pairs of addresses within ``max_nm`` and ``max_alt_ft`` in the same UTC minute.

    Positions become points on the unit sphere, blocked into a 3-D grid whose
    cells are ``cell_factor`` times the matching chord.  One side keeps its own
    cell; the other is copied only into the neighbouring cells it is close to,
    so every close pair meets exactly once and no minute is compared as a whole.
    """
    import math

    chord = 2.0 * math.sin(max_nm / (2.0 * radius_nm))
    cell = chord * cell_factor
    airborne = (clean.where(~F.col("on_ground") & F.col("alt_baro").isNotNull())
                .select(KEY, F.date_trunc("minute", TS).alias("minute"), "lat", "lon",
                        "alt_baro"))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    pts = airborne.select("*", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    for axis in ("x", "y", "z"):
        pts = pts.withColumn(f"_c{axis}", F.floor(F.col(f"_{axis}") / F.lit(cell)).cast("long"))

    def near(axis: str) -> Column:
        pos = F.col(f"_{axis}") - F.col(f"_c{axis}") * F.lit(cell)
        return F.array_compact(F.array(
            F.when(pos < F.lit(chord), F.lit(-1)), F.lit(0),
            F.when(F.lit(cell) - pos < F.lit(chord), F.lit(1))))

    home = pts.select(F.col(KEY).alias("acft_a"), "minute", F.col("lat").alias("lat_a"),
                      F.col("lon").alias("lon_a"), F.col("alt_baro").alias("alt_a"),
                      "_cx", "_cy", "_cz")
    b = pts.select(F.col(KEY).alias("acft_b"), "minute", F.col("lat").alias("lat_b"),
                   F.col("lon").alias("lon_b"), F.col("alt_baro").alias("alt_b"),
                   "_x", "_y", "_z", "_cx", "_cy", "_cz")
    b = b.withColumn("_nx", near("x")).withColumn("_ny", near("y")).withColumn("_nz", near("z"))
    b = (b.withColumn("_dx", F.explode("_nx")).withColumn("_dy", F.explode("_ny"))
         .withColumn("_dz", F.explode("_nz")))
    b = b.select("acft_b", "minute", "lat_b", "lon_b", "alt_b",
                 (F.col("_cx") + F.col("_dx")).alias("_cx"),
                 (F.col("_cy") + F.col("_dy")).alias("_cy"),
                 (F.col("_cz") + F.col("_dz")).alias("_cz"))
    joined = home.join(b, ["minute", "_cx", "_cy", "_cz"], "inner").where(
        F.col("acft_a") < F.col("acft_b"))
    dist = great_circle_nm(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"),
                           radius_nm)
    close = joined.select("acft_a", "acft_b", "minute", dist.alias("_d"),
                          F.abs(F.col("alt_a") - F.col("alt_b")).alias("_dalt"))
    close = close.where((F.col("_d") <= F.lit(max_nm)) & (F.col("_dalt") <= F.lit(max_alt_ft)))
    return close.groupBy("acft_a", "acft_b", "minute").agg(F.min("_d").alias("min_distance_nm"))


# -- feature table -----------------------------------------------------------------

def ml_feature_table(clean: DataFrame, window_rows: int = 5) -> DataFrame:
    """Per observation: motion features, altitude change, speed variability, class, region.

    ``speed_variability`` is the sample standard deviation of the non-null
    ``speed_mph`` among the row and the aircraft's previous ``window_rows - 1``
    rows; null with fewer than two values.
    """
    k = window_rows - 1
    base = clean.select(KEY, TS, "alt_baro", "speed_mph", "computed_climb_rate_fpm",
                        "acceleration_kts_per_s", "heading_change_deg", "aircraft_type", "region")
    rows = ordered.previous_values(base, KEY, TS, ["alt_baro", "speed_mph"], k=k)
    values = F.array_compact(F.array(F.col("speed_mph"),
                                     *[F.col(f"prev{j}_speed_mph") for j in range(1, k + 1)]))
    n = F.size(values)
    mean = F.try_divide(F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v), n)
    sq = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean))
    stddev = F.when(n >= 2, F.sqrt(F.try_divide(sq, n - 1)))
    return rows.select(
        KEY, TS,
        F.col("computed_climb_rate_fpm").alias("climb_rate"),
        F.col("acceleration_kts_per_s").alias("acceleration"),
        F.col("heading_change_deg").alias("heading_change"),
        (F.col("alt_baro") - F.col("prev1_alt_baro")).cast("double").alias("altitude_change"),
        stddev.alias("speed_variability"),
        "aircraft_type", "region")


# -- daily summaries ---------------------------------------------------------------

def aircraft_daily_summary(clean: DataFrame, max_gap_ms: int = LEG_GAP_MS) -> DataFrame:
    """Per aircraft and UTC day: observations, first and last time, top altitude,
    distance over legs at most ``max_gap_ms`` long (credited to the later row's
    day) and regions visited."""
    rows = with_previous(clean.select(KEY, TS, "lat", "lon", "alt_baro", "region"),
                         [TS, "lat", "lon"])
    leg = elapsed_ms(F.col(TS), F.col("prev_timestamp")) <= max_gap_ms
    dist = F.when(leg, great_circle_nm(F.col("prev_lat"), F.col("prev_lon"),
                                       F.col("lat"), F.col("lon")))
    return rows.groupBy(KEY, F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"),
        F.max("alt_baro").alias("max_alt"),
        F.coalesce(F.sum(dist), F.lit(0.0)).alias("distance_nm"),
        F.size(F.collect_set("region")).alias("n_regions"))


def region_dwell_time(clean: DataFrame, max_gap_ms: int = LEG_GAP_MS) -> DataFrame:
    """Per region and UTC day: hours aircraft spent there, from consecutive
    observations at most ``max_gap_ms`` apart that share the region (credited
    to the later row's day), and the aircraft seen there that day."""
    rows = with_previous(clean.select(KEY, TS, "region"), [TS, "region"])
    gap = elapsed_ms(F.col(TS), F.col("prev_timestamp"))
    stay = F.when((gap <= max_gap_ms) & (F.col("prev_region") == F.col("region")),
                  gap / F.lit(3_600_000.0))
    return rows.groupBy("region", F.to_date(TS).alias("day")).agg(
        F.coalesce(F.sum(stay), F.lit(0.0)).alias("dwell_hours"),
        F.count_distinct(KEY).alias("n_aircraft"))
