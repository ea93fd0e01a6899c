"""Predict an aircraft's class from how it flies.

Every aircraft is described by its mean and top speed and altitude in the air.
For each class the features of its known members give a normal distribution,
and an aircraft goes to the class under which its own features are likeliest.

An aircraft of known class is taken out of all sums before it is compared with
them, so its prediction never rests on its own rows or class.  This costs one
pass over the tracks and two small aggregates, not a model for each aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KNOWN_CLASSES = ("fighter", "tanker", "transport", "isr", "helicopter", "trainer")

# Readings beyond these are faults; they count as the limit.
MAX_SPEED_KN, MAX_ALTITUDE_FT = 1500.0, 80_000.0
# Features are in units of 100 kn and 10,000 ft, in which classes spread by about 0.3.
PRIOR_VARIANCE, PRIOR_ROWS = 0.1, 3.0
# Mean and top of one measure tell much the same, so each counts half.
EVIDENCE_WEIGHT = 0.5
# A feature that every aircraft has; it carries the class's number of members.
MEMBERSHIP = "membership"


def flight_features(clean: DataFrame) -> DataFrame:
    """``acft_ID``, ``feature``, ``value``: how each aircraft flies, missing features left out."""
    in_air = ~F.coalesce("on_ground", F.lit(False))
    speed = F.when(in_air, F.least("gs", F.lit(MAX_SPEED_KN)) / F.lit(100.0))
    altitude = F.when(in_air, F.least(F.col("alt_baro").cast("double"), F.lit(MAX_ALTITUDE_FT)) / F.lit(10_000.0))
    measures = {MEMBERSHIP: F.lit(0.0), "mean_speed": F.avg(speed), "top_speed": F.max(speed),
                "mean_altitude": F.avg(altitude), "top_altitude": F.max(altitude)}
    wide = clean.groupBy("acft_ID").agg(*[column.alias(name) for name, column in measures.items()])
    return wide.unpivot("acft_ID", list(measures), "feature", "value").where("value IS NOT NULL")


def predict_classes(clean: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """``acft_ID``, ``known_type``, ``predicted_type`` and ``confidence`` of every aircraft in ``clean``.

    ``known_type`` is the class in ``dim_aircraft``.  An aircraft without speeds
    and altitudes gets the commonest class.  A class whose only known member is
    the aircraft itself is predicted only if no other class is known, with
    confidence 0.  Without any known class, prediction and confidence are null.
    """
    known = dim_aircraft.select(F.col("aircraft_id").alias("acft_ID"), F.col("aircraft_type").alias("known_type"))
    features = flight_features(clean).join(known, "acft_ID", "left")
    x = F.col("value")
    # At most one row for each feature and class.
    classes = (features.where(F.col("known_type").isin(*KNOWN_CLASSES))
               .groupBy("feature", F.col("known_type").alias("class"))
               .agg(F.count(x).alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("ss")))
    every_class = Window.partitionBy("feature")
    classes = classes.withColumns({"all_n": F.sum("n").over(every_class), "all_s": F.sum("s").over(every_class)})

    own_class = F.when(F.col("known_type") == F.col("class"), 1).otherwise(0)
    is_known = F.when(F.col("known_type").isin(*KNOWN_CLASSES), 1).otherwise(0)
    others = features.join(F.broadcast(classes), "feature").select(
        "acft_ID", "feature", "class", x,
        (F.col("n") - own_class).alias("n"), (F.col("s") - own_class * x).alias("s"), (F.col("ss") - own_class * x * x).alias("ss"),
        # A class with few members leans on the mean of all classes.
        F.coalesce(F.try_divide(F.col("all_s") - is_known * x, F.col("all_n") - is_known), x).alias("overall"))
    mean = (F.col("s") + F.col("overall")) / (F.col("n") + 1)
    spread = F.greatest(F.col("ss") - F.coalesce(F.try_divide(F.col("s") * F.col("s"), F.col("n")), F.lit(0.0)), F.lit(0.0))
    variance = (spread + F.lit(PRIOR_ROWS * PRIOR_VARIANCE)) / (F.col("n") + F.lit(PRIOR_ROWS))
    fit = F.lit(-0.5 * EVIDENCE_WEIGHT) * ((x - mean) * (x - mean) / variance + F.log(variance))
    of_membership = F.col("feature") == MEMBERSHIP
    scores = others.groupBy("acft_ID", "class").agg(
        F.sum(F.when(of_membership, F.log(F.greatest("n", F.lit(1)))).otherwise(fit)).alias("score"),
        F.bool_or(of_membership & (F.col("n") > 0)).alias("has_others"))

    weight = F.when(F.col("has_others"), F.exp(F.col("score") - F.max(F.when(F.col("has_others"), F.col("score")))
                                               .over(Window.partitionBy("acft_ID")))).otherwise(F.lit(0.0))
    best = scores.withColumn("weight", weight).groupBy("acft_ID").agg(
        F.max_by("class", F.struct("has_others", "score", "class")).alias("predicted_type"),
        F.coalesce(F.try_divide(F.max("weight"), F.sum("weight")), F.lit(0.0)).alias("confidence"))
    return (features.where(of_membership).select("acft_ID", "known_type").join(best, "acft_ID", "left")
            .select("acft_ID", "known_type", "predicted_type", "confidence"))
