"""A clean-track table maintained in increments, partitioned by event day.

Two ways to add data:

* :meth:`TrackStore.append` -- stored rows never change.  New rows whose key
  is already stored are dropped; a new row's differences are taken against
  the latest earlier row of its aircraft among stored and new rows.  A late
  row therefore leaves its stored successor as it was.
* :meth:`TrackStore.rebuild_days` -- given days are recomputed from the
  accumulated validated reports, so late rows take their place in each track.
  :meth:`TrackStore.affected_days` names the days to rebuild for new reports:
  their own and those of their successors.  No other day is rewritten.

Both need the row that precedes a day for every aircraft, however far back.
A small ``tails`` table keeps, per day and aircraft, the day's last row; the
latest tail before a day is the look-back, so history is never rescanned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyloom import schemas
from skyloom.operators import enrich, ordered, tracks

DAY = "event_day"
TAIL_COLUMNS = ("acft_ID", "timestamp", "alt_baro", "gs", "heading")
CONTEXT = "_context"


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date("timestamp"))


class TrackStore:
    """Clean tracks below ``root``: ``clean/`` and ``tails/``, both by ``event_day``."""

    def __init__(self, spark: SparkSession, root: str, bucket_ms: int = ordered.DEFAULT_BUCKET_MS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_ms = bucket_ms
        self._create()

    # -- storage -----------------------------------------------------------------
    @property
    def clean_path(self) -> str:
        return f"{self.root}/clean"

    @property
    def tails_path(self) -> str:
        return f"{self.root}/tails"

    def _clean_schema(self) -> T.StructType:
        return T.StructType(list(schemas.CLEAN.fields) + [T.StructField(DAY, T.DateType())])

    def _tails_schema(self) -> T.StructType:
        fields = {f.name: f for f in schemas.CLEAN.fields}
        return T.StructType([fields[c] for c in TAIL_COLUMNS] + [T.StructField(DAY, T.DateType())])

    def _create(self) -> None:
        empty = self.spark.createDataFrame
        empty([], self._clean_schema()).write.mode("ignore").partitionBy(DAY).parquet(self.clean_path)
        empty([], self._tails_schema()).write.mode("ignore").partitionBy(DAY).parquet(self.tails_path)

    def clean(self) -> DataFrame:
        """The clean track table, without its partition column."""
        return (self.spark.read.schema(self._clean_schema()).parquet(self.clean_path)
                .select(*schemas.names(schemas.CLEAN)))

    def _clean_with_day(self) -> DataFrame:
        return self.spark.read.schema(self._clean_schema()).parquet(self.clean_path)

    def _tails(self) -> DataFrame:
        return self.spark.read.schema(self._tails_schema()).parquet(self.tails_path)

    def _overwrite_days(self, df: DataFrame, path: str) -> None:
        (df.sortWithinPartitions(DAY, "acft_ID", "timestamp").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path))

    # -- look-back ---------------------------------------------------------------
    def lookback_before(self, day) -> DataFrame:
        """Per aircraft, its last stored row before ``day``, as context rows."""
        tails = self._tails().where(F.col(DAY) < F.lit(day))
        last = F.max_by(F.struct(*TAIL_COLUMNS[1:]), "timestamp")
        return (tails.groupBy("acft_ID").agg(last.alias("_t"))
                .select("acft_ID", *[F.col(f"_t.{c}").alias(c) for c in TAIL_COLUMNS[1:]]))

    def _derive(self, rows: DataFrame) -> DataFrame:
        """Deduplicate, difference and enrich; context rows only feed the differences."""
        derived = enrich.enrich(tracks.dedupe_and_differences(rows, self.bucket_ms))
        return _with_day(derived.where(~F.col(CONTEXT))).select(
            *schemas.names(schemas.CLEAN), DAY)

    def _write_tails(self, days_clean: DataFrame) -> None:
        last = F.max_by(F.struct(*TAIL_COLUMNS[1:]), "timestamp")
        tails = (days_clean.groupBy(DAY, "acft_ID").agg(last.alias("_t"))
                 .select(*[F.col(c) if c == "acft_ID" else F.col(f"_t.{c}").alias(c)
                           for c in TAIL_COLUMNS], DAY))
        self._overwrite_days(tails, self.tails_path)

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back (cuts lineage)."""
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clean_of(self, normalized: DataFrame) -> DataFrame:
        """The stored clean rows of the given observations, read from their days only."""
        keys = _with_day(normalized).select("acft_ID", "timestamp", DAY).distinct()
        bounds = keys.agg(F.min(DAY).alias("lo"), F.max(DAY).alias("hi")).first()
        stored = self._clean_with_day()
        if bounds["lo"] is not None:
            stored = stored.where(F.col(DAY).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        return stored.join(keys, ["acft_ID", "timestamp", DAY], "left_semi").select(*schemas.names(schemas.CLEAN))

    # -- increments ----------------------------------------------------------------
    def append(self, normalized: DataFrame) -> int:
        """Add new observations; stored keys win and stored rows never change.

        ``normalized`` holds validated reports with ``timestamp`` as an instant.
        Returns the number of rows appended.
        """
        new = _with_day(normalized).withColumn(CONTEXT, F.lit(False))
        bounds = new.agg(F.min(DAY).alias("lo"), F.max(DAY).alias("hi")).first()
        if bounds["lo"] is None:
            return 0
        stored = self._clean_with_day().where(F.col(DAY) >= F.lit(bounds["lo"]))
        new = new.join(stored.where(F.col(DAY) <= F.lit(bounds["hi"])).select("acft_ID", "timestamp"),
                       ["acft_ID", "timestamp"], "left_anti")
        context = (stored.select(*TAIL_COLUMNS)
                   .unionByName(self.lookback_before(bounds["lo"]))
                   .withColumn(CONTEXT, F.lit(True)))
        rows = new.drop(DAY).unionByName(context, allowMissingColumns=True)
        added = self._staged(self._derive(rows), "append")
        n = added.count()
        if n:
            (added.sortWithinPartitions(DAY, "acft_ID", "timestamp").write.mode("append")
             .partitionBy(DAY).parquet(self.clean_path))
            days = [r[DAY] for r in added.select(DAY).distinct().collect()]
            # A day's new tail is the latest of its old tail and the rows just added.
            candidates = (self._tails().where(F.col(DAY).isin(days))
                          .unionByName(added.select(*TAIL_COLUMNS, DAY)))
            self._write_tails(self._staged(candidates, "tails"))
        return n

    def affected_days(self, normalized: DataFrame) -> list:
        """The event days of new observations and of the rows that follow them in their tracks."""
        new = _with_day(normalized).select("acft_ID", DAY, F.lit(True).alias("_new"))
        first = new.agg(F.min(DAY)).first()[0]
        if first is None:
            return []
        stored = self._tails().where(F.col(DAY) > F.lit(first)).select("acft_ID", DAY, F.lit(False).alias("_new"))
        following = F.lead(DAY).over(Window.partitionBy("acft_ID").orderBy(DAY))
        seen = new.unionByName(stored).groupBy("acft_ID", DAY).agg(F.max("_new").alias("_new"))
        days = seen.withColumn("_next", following).where("_new").select(F.explode(F.array(DAY, "_next")).alias(DAY))
        return sorted(r[DAY] for r in days.where(F.col(DAY).isNotNull()).distinct().collect())

    def _lookback_of(self, days: list) -> DataFrame:
        """Per aircraft, its last stored row before each of ``days``, without rows of those days, as context rows."""
        following = F.array_min(F.filter(F.lit(days), lambda d: d > F.col(DAY)))
        tails = self._tails().where((F.col(DAY) < F.lit(days[-1])) & ~F.col(DAY).isin(days))
        last = F.max_by(F.struct(*TAIL_COLUMNS[1:]), "timestamp")
        return (tails.groupBy("acft_ID", following.alias("_day")).agg(last.alias("_t"))
                .select("acft_ID", *[F.col(f"_t.{c}").alias(c) for c in TAIL_COLUMNS[1:]]))

    def rebuild_days(self, validated_normalized: DataFrame, days: list) -> None:
        """Recompute the given event days, in ascending order, from all validated reports of those days.

        Reports of other days may be included; they are ignored.
        """
        rows = (_with_day(validated_normalized).where(F.col(DAY).isin(days)).drop(DAY)
                .withColumn(CONTEXT, F.lit(False)))
        context = self._lookback_of(days).withColumn(CONTEXT, F.lit(True))
        rebuilt = self._staged(self._derive(rows.unionByName(context, allowMissingColumns=True)),
                               "rebuild")
        self._overwrite_days(rebuilt, self.clean_path)
        self._write_tails(rebuilt)
