"""Bucketed per-key operations against the plain per-key window they replace."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyloom.operators import ordered

BASE = datetime(2026, 3, 2)


def _rows(n=600, seed=7):
    rng = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", "d"])
        ts = BASE + timedelta(seconds=rng.randrange(0, 3 * 86400))
        if (key, ts) in seen:
            continue
        seen.add((key, ts))
        value = None if rng.random() < 0.1 else rng.uniform(-100, 100)
        rows.append((key, ts, value))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, ts timestamp, v double")


def test_previous_values_match_plain_lag(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", *[F.lag("v", j).over(w).alias(f"p{j}") for j in (1, 2, 3)])
    got = ordered.previous_values(df, "k", "ts", ["v"], k=3, bucket_ms=600_000)
    got = got.select("k", "ts", *[F.col(f"prev{j}_v").alias(f"p{j}") for j in (1, 2, 3)])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_previous_value_single(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", F.lag("ts").over(w).alias("p"))
    got = ordered.previous_values(df, "k", "ts", ["ts"], bucket_ms=3_600_000).select(
        "k", "ts", F.col("prev_ts").alias("p"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_sum_and_sequence(spark):
    df = _frame(spark).withColumn("one", F.lit(1).cast("long"))
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "ts", F.sum("one").over(w).alias("s"))
    got = ordered.running_sum(df, "k", "ts", "one", "s", bucket_ms=900_000).select("k", "ts", "s")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    seq = ordered.global_sequence(df.select("k", "ts"), "k", "ts", bucket_ms=900_000)
    want_seq = df.select("k", "ts", F.row_number().over(Window.orderBy("k", "ts")).alias("seq"))
    assert seq.exceptAll(want_seq).count() == 0 and want_seq.exceptAll(seq).count() == 0


def test_hot_key_is_spread_over_many_tasks(spark):
    # One address holds well over a third of all rows.
    rows = [("hot", BASE + timedelta(seconds=7 * i), float(i)) for i in range(12000)]
    rows += [(f"k{i % 40}", BASE + timedelta(seconds=61 * i), float(i)) for i in range(8000)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = ordered.previous_values(df, "k", "ts", ["v"], bucket_ms=3_600_000)
        hot = (out.where(F.col("k") == "hot").groupBy(F.spark_partition_id().alias("p"))
               .count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    counts = sorted(r["count"] for r in hot)
    assert sum(counts) == 12000
    assert len(counts) >= 4, "the hot key must not sit in one task"
    assert counts[-1] <= 0.5 * 12000
