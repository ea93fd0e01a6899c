"""Behaviour analytics: flight profiles and anomaly scores.

* **Flight profiles.**  Each flight segment (see
  :func:`skyloom.operators.activity.segment_rows`) is summarised by its
  motion features and labelled ``ground``, ``orbit``, ``low-level`` or
  ``transit`` by fixed, documented thresholds.
* **Anomaly scores.**  Each observation's motion features are compared with
  the median of its aircraft class.  The deviation is measured in the class's
  usual spread: the larger of what its median and its mean absolute deviation
  say, so that a feature that hardly ever moves, or one with many moderate
  outliers, is judged fairly.  The score is the largest such deviation and
  names its feature.  Rates over very short gaps are noise and not scored.

All per-class statistics are aggregates with map-side combining; the class
table has one row per class, so joining it back is a broadcast of a bounded
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators import activity

# Flight-profile thresholds.
GROUND_SHARE = 0.5          # at least half of the segment's reports on the ground
ORBIT_TURN_DEG = 720.0      # two full turns or more
LOW_LEVEL_FT = 3000.0       # median airborne altitude below this

ANOMALY_FEATURES = ("computed_climb_rate_fpm", "acceleration_kts_per_s", "heading_change_deg",
                    "speed_mph", "alt_baro")
RATE_FEATURES = ("computed_climb_rate_fpm", "acceleration_kts_per_s")
MIN_RATE_SECONDS = 10
# Standard deviations of a normal distribution per median and per mean absolute deviation.
MAD_TO_SIGMA, MEAN_DEVIATION_TO_SIGMA = 1.4826, 1.2533
ANOMALY_THRESHOLD = 6.0


def segment_profiles(clean: DataFrame, max_gap_ms: int = activity.SEGMENT_GAP_MS) -> DataFrame:
    """Motion features per flight segment, and its behaviour label."""
    seg = activity.segment_rows(clean, max_gap_ms, columns=(
        "alt_baro", "region", "heading_change_deg", "on_ground", "speed_mph",
        "computed_climb_rate_fpm"))
    turn = F.when(~F.col("segment_start"), F.abs("heading_change_deg"))
    airborne_alt = F.when(~F.col("on_ground"), F.col("alt_baro"))
    feats = seg.groupBy("acft_ID", "segment_no").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("n_obs"),
        F.avg(F.col("on_ground").cast("double")).alias("ground_share"),
        F.percentile_approx(airborne_alt, 0.5, 1000).cast("double").alias("median_alt"),
        F.max("alt_baro").alias("max_alt"),
        F.avg("speed_mph").alias("mean_speed_mph"),
        F.coalesce(F.sum(turn), F.lit(0.0)).alias("total_turn"),
        F.avg(F.abs("computed_climb_rate_fpm")).alias("mean_abs_climb_fpm"))
    label = (F.when(F.col("ground_share") >= GROUND_SHARE, F.lit("ground"))
             .when(F.col("total_turn") >= ORBIT_TURN_DEG, F.lit("orbit"))
             .when(F.col("median_alt") < LOW_LEVEL_FT, F.lit("low-level"))
             .otherwise(F.lit("transit")))
    duration = (F.unix_millis("end_ts") - F.unix_millis("start_ts")) / F.lit(1000.0)
    return feats.select("*", duration.alias("duration_s"), label.alias("cluster"))


def anomaly_scores(clean: DataFrame, features: tuple[str, ...] = ANOMALY_FEATURES,
                   threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Robust z-score of each observation against its aircraft class.

    A feature that is null, or has the same value in the whole class, is not scored.
    """
    steady = F.col("time_delta_s") >= MIN_RATE_SECONDS
    clean = clean.select("acft_ID", "timestamp", "aircraft_type", "region", *[
        (F.when(steady, F.col(f)) if f in RATE_FEATURES else F.col(f)).alias(f) for f in features])
    stats = [F.percentile_approx(f, 0.5, 10_000).alias(f"_med_{f}") for f in features]
    medians = clean.groupBy("aircraft_type").agg(*stats)
    with_med = clean.join(F.broadcast(medians), "aircraft_type", "left")
    deviations = with_med.select(
        "aircraft_type", *[F.abs(F.col(f) - F.col(f"_med_{f}")).alias(f"_dev_{f}") for f in features])
    spreads = deviations.groupBy("aircraft_type").agg(
        *[F.greatest(F.lit(MAD_TO_SIGMA) * F.percentile_approx(f"_dev_{f}", 0.5, 10_000),
                     F.lit(MEAN_DEVIATION_TO_SIGMA) * F.avg(f"_dev_{f}")).alias(f"_sigma_{f}") for f in features])
    scored = with_med.join(F.broadcast(spreads), "aircraft_type", "left")
    zs = [F.try_divide(F.abs(F.col(f) - F.col(f"_med_{f}")),
                       F.col(f"_sigma_{f}")).alias(f) for f in features]
    per_feature = scored.select("acft_ID", "timestamp", "aircraft_type", "region",
                                F.struct(*zs).alias("_z"))
    pairs = F.array(*[F.struct(F.coalesce(F.col(f"_z.{f}"), F.lit(-1.0)).alias("z"),
                               F.lit(f).alias("feature")) for f in features])
    best = F.array_max(pairs)
    return per_feature.select(
        "acft_ID", "timestamp", "aircraft_type", "region",
        F.when(best["z"] >= 0, best["z"]).alias("score"),
        F.when(best["z"] >= 0, best["feature"]).alias("top_feature"),
        F.coalesce(best["z"] > F.lit(threshold), F.lit(False)).alias("is_anomaly"))

