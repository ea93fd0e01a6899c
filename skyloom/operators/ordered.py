"""Per-key ordered operations that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task.  A single shared aircraft address can hold a large share of all
reports, so these operators partition by ``(key, time bucket)`` instead:

* inside a bucket, ordinary window functions give the row's neighbours;
* a bucket-level summary (a few rows per bucket) carries the tail of each
  bucket to the next non-empty bucket of the same key, through a small window
  over buckets;
* the summary is joined back on ``(key, bucket)``, the same partitioning the
  rows already have, so the rows are shuffled once.

Results equal the plain per-key window for any bucket width; the width only
bounds how many rows one task sorts for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
ROW_IN_BUCKET = "_row_in_bucket"
BUCKET_ROWS = "_bucket_rows"

DEFAULT_BUCKET_MS = 3_600_000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def bucket_of(ts: Column, bucket_ms: int) -> Column:
    """Time bucket number of a timestamp."""
    return F.floor(F.unix_millis(ts) / F.lit(bucket_ms)).cast("long")


def with_bucket(df: DataFrame, ts: str, bucket_ms: int = DEFAULT_BUCKET_MS,
                keys: str | Sequence[str] = ()) -> DataFrame:
    """Add the time bucket; rows need a key and a time, so rows missing either are dropped.

    Stating the non-null condition here, once, keeps the row branch and the
    bucket-summary branch of a plan identical, so Spark reuses one shuffle.
    """
    present = F.col(ts).isNotNull()
    for key in _keys(keys):
        present = present & F.col(key).isNotNull()
    return df.where(present).withColumn(BUCKET, bucket_of(F.col(ts), bucket_ms))


def bucket_window(keys: str | Sequence[str], order: Sequence[Column | str]):
    return Window.partitionBy(*_keys(keys), BUCKET).orderBy(*order)


def previous_values(df: DataFrame, keys: str | Sequence[str], ts: str,
                    columns: Sequence[str], k: int = 1,
                    bucket_ms: int = DEFAULT_BUCKET_MS,
                    prefix: str = "prev", keep_bucket: bool = False) -> DataFrame:
    """Add ``{prefix}{j}_{c}``: column ``c`` of the j-th previous row of the key.

    Rows are ordered by ``ts`` within each key (``ts`` must be unique per key);
    j runs from 1 to ``k``.  The first rows of a key get null.  For ``k == 1``
    the columns are named ``{prefix}_{c}``.  With ``keep_bucket`` the bucket
    column stays, so a following per-key step can reuse the partitioning
    instead of shuffling the rows again.
    """
    if k == 1:
        out = dedupe_with_previous(df, keys, ts, columns, bucket_ms=bucket_ms, prefix=prefix)
        return out if keep_bucket else out.drop(BUCKET)
    keys = _keys(keys)
    base = df if BUCKET in df.columns else with_bucket(df, ts, bucket_ms, keys)
    w = bucket_window(keys, [F.col(ts)])
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lags = [F.lag(c, j).over(w).alias(f"_lag{j}_{c}") for j in range(1, k + 1) for c in columns]
    rows = base.select("*", F.row_number().over(w).alias(ROW_IN_BUCKET),
                       F.count(F.lit(1)).over(whole).alias(BUCKET_ROWS), *lags)

    # The last k rows of each bucket, oldest first.
    tail_struct = F.struct(F.col(ts).alias("_t"), *[F.col(c) for c in columns])
    tails = (rows.where(F.col(ROW_IN_BUCKET) > F.col(BUCKET_ROWS) - k)
             .groupBy(*keys, BUCKET)
             .agg(F.array_sort(F.collect_list(tail_struct)).alias("_tail")))
    # The last k rows before each bucket, from up to k earlier non-empty buckets.
    over_buckets = (Window.partitionBy(*keys).orderBy(BUCKET)
                    .rowsBetween(-k, -1))
    carried = F.array_sort(F.flatten(F.collect_list("_tail").over(over_buckets)))
    carry = tails.select(*keys, BUCKET, carried.alias("_carry"))
    carry = carry.select(*keys, BUCKET, F.slice(
        "_carry", F.greatest(F.size("_carry") - F.lit(k - 1), F.lit(1)), k).alias("_carry"))

    joined = rows.join(carry, [*keys, BUCKET], "left")
    out = []
    for j in range(1, k + 1):
        # 0-based index of the j-th previous row in the carried tail.
        idx = F.size("_carry") - F.lit(j) + F.col(ROW_IN_BUCKET) - F.lit(1)
        for c in columns:
            name = f"{prefix}_{c}" if k == 1 else f"{prefix}{j}_{c}"
            from_carry = F.get(F.col("_carry"), idx)[c]
            out.append(F.when(F.col(ROW_IN_BUCKET) > j, F.col(f"_lag{j}_{c}"))
                       .otherwise(from_carry).alias(name))
    kept = [c for c in base.columns if c != BUCKET]
    return joined.select(*kept, *out)


def latest_first(ts: str, tie_break: Sequence[str]) -> Column:
    """Ordering key whose minimum is the latest row, ties going to the lowest ``tie_break``."""
    return F.struct((-F.unix_micros(F.col(ts))).alias("_neg_t"), *[F.col(c) for c in tie_break])


def dedupe_with_previous(df: DataFrame, keys: str | Sequence[str], ts: str,
                         columns: Sequence[str], tie_break: Sequence[str] = (),
                         bucket_ms: int = DEFAULT_BUCKET_MS, prefix: str = "prev") -> DataFrame:
    """One row per (key, ts), plus ``{prefix}_{c}`` from the key's previous row in time.

    Among rows sharing (key, ts) the survivor has the lowest ``tie_break``
    values.  The rows are shuffled once, on (key, bucket); deduplication and
    the in-bucket neighbour share that shuffle and one sort.  The last row of
    each bucket comes from a separate aggregate that combines map-side, so
    only one small row per bucket crosses the network to reach the next
    bucket of the same key.
    """
    keys = _keys(keys)
    rows = with_bucket(df, ts, bucket_ms, keys)
    w = bucket_window(keys, [F.col(ts), *[F.col(c) for c in tie_break]])
    marked = rows.select("*", F.lag(ts).over(w).alias("_same_before"))
    survivors = (marked.where(F.col("_same_before").isNull() | (F.col("_same_before") != F.col(ts)))
                 .drop("_same_before"))
    w_prev = bucket_window(keys, [F.col(ts)])
    with_lags = survivors.select(
        "*", F.row_number().over(w_prev).alias(ROW_IN_BUCKET),
        *[F.lag(c).over(w_prev).alias(f"_lag_{c}") for c in columns])

    last = F.min_by(F.struct(*[F.col(c) for c in columns]), latest_first(ts, tie_break))
    tails = rows.groupBy(*keys, BUCKET).agg(last.alias("_tail"))
    over_buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = tails.select(*keys, BUCKET, F.lag("_tail").over(over_buckets).alias("_carry"))

    joined = with_lags.join(carry, [*keys, BUCKET], "left")
    out = [F.when(F.col(ROW_IN_BUCKET) > 1, F.col(f"_lag_{c}"))
           .otherwise(F.col("_carry")[c]).alias(f"{prefix}_{c}") for c in columns]
    return joined.select(*[c for c in rows.columns], *out)


def running_sum(df: DataFrame, keys: str | Sequence[str], ts: str, value: str,
                out: str, bucket_ms: int = DEFAULT_BUCKET_MS,
                key_offsets: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``ts`` order, inclusive.

    ``key_offsets`` (columns: keys, ``_offset``) adds a per-key starting value.
    """
    keys = _keys(keys)
    base = df if BUCKET in df.columns else with_bucket(df, ts, bucket_ms, keys)
    w = bucket_window(keys, [F.col(ts)]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = base.withColumn("_within", F.sum(value).over(w))
    totals = rows.groupBy(*keys, BUCKET).agg(F.sum(value).alias("_total"))
    before = (Window.partitionBy(*keys).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, BUCKET,
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    if key_offsets is not None:
        offsets = (offsets.join(key_offsets, keys, "left")
                   .select(*keys, BUCKET,
                           (F.col("_before") + F.coalesce(F.col("_offset"), F.lit(0))).alias("_before")))
    joined = rows.join(offsets, [*keys, BUCKET], "left")
    return joined.select(*base.columns, (F.col("_within") + F.col("_before")).alias(out))


def global_sequence(df: DataFrame, key: str, ts: str, out: str = "seq",
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out``: 1-based position of each row in (key, ts) order over the whole table.

    ``key`` is text.  Rows are counted per key, the keys' counts are summed in
    order within groups of keys that begin alike, and only one count for each
    beginning goes through a single task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_head", F.substring(key, 1, 3))
    before = (Window.unboundedPreceding, -1)
    heads = per_key.groupBy("_head").agg(F.sum("_n").alias("_n")).select(
        "_head", F.coalesce(F.sum("_n").over(Window.orderBy("_head").rowsBetween(*before)), F.lit(0)).alias("_smaller"))
    within = Window.partitionBy("_head").orderBy(key).rowsBetween(*before)
    key_offsets = per_key.join(heads, "_head").select(
        key, (F.coalesce(F.sum("_n").over(within), F.lit(0)) + F.col("_smaller")).alias("_offset"))
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    numbered = running_sum(ones, key, ts, "_one", out, bucket_ms, key_offsets=key_offsets)
    return numbered.drop("_one", BUCKET)



def last_known(df: DataFrame, keys: str | Sequence[str], ts: str, columns: Sequence[str],
               tie_break: Sequence[str] = (), bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Replace each of ``columns`` by its latest non-null value up to and including the row.

    Rows are ordered by (``ts``, ``tie_break``), unique per key.
    """
    keys = _keys(keys)
    rows = with_bucket(df, ts, bucket_ms, keys)
    order = [F.col(ts), *[F.col(c) for c in tie_break]]
    so_far = bucket_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(so_far) for c in columns})
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in columns]
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*keys, BUCKET).agg(*latest).select(
        *keys, BUCKET, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in columns])
    joined = filled.join(carry, [*keys, BUCKET], "left")
    return joined.select(*[F.coalesce(f"_in_{c}", f"_before_{c}").alias(c) if c in columns else F.col(c) for c in df.columns])
