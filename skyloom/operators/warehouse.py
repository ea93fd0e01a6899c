"""The star schema: two dimensions and one fact table as Parquet folders.

Layout below a warehouse root::

    dim_aircraft/              aircraft_id, registration, type_code, aircraft_type
    dim_location/              region
    fact_aircraft_activity/    partitioned by event_date (UTC date of timestamp)

Loads are idempotent inserts: a stored key always wins and is never updated;
only absent keys are appended.  Dimensions load before facts, so a load that
stops part way is repaired by running it again.  New facts are staged in the
warehouse, audited (null keys, repeated keys, orphan references), and only
then appended, so a failed audit leaves the fact table untouched.

The anti-join against stored facts reads only the partitions of the dates
present in the batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyloom import schemas
from skyloom.operators import enrich, ordered, tracks

DATE = "event_date"
FACT_KEY = ("aircraft_id", "timestamp")
FACT_COLUMNS = schemas.names(schemas.FACT)
COMPARED_FACT_COLUMNS = ("region", "lat", "lon", "altitude", "speed", "climb_rate",
                         "acceleration", "heading_change", "on_ground")


class AuditFailed(RuntimeError):
    """Raised when staged facts violate a key rule; nothing was appended."""


def facts_from_clean(clean: DataFrame) -> DataFrame:
    """Project clean track rows onto the fact table's columns."""
    return clean.select(
        F.col("acft_ID").alias("aircraft_id"), "region", "timestamp", "lat", "lon",
        F.col("alt_baro").cast("double").alias("altitude"),
        F.col("speed_mph").alias("speed"),
        F.col("computed_climb_rate_fpm").alias("climb_rate"),
        F.col("acceleration_kts_per_s").alias("acceleration"),
        F.col("heading_change_deg").alias("heading_change"),
        "on_ground",
    )


def new_aircraft(clean: DataFrame) -> DataFrame:
    """One dimension row per aircraft of the batch, from its earliest clean row."""
    first = F.min_by(F.struct("registration", "type_code", "aircraft_type"), "timestamp")
    return (clean.groupBy("acft_ID").agg(first.alias("_first"))
            .select(F.col("acft_ID").alias("aircraft_id"), "_first.registration",
                    "_first.type_code", "_first.aircraft_type"))


def key_text(aircraft_id, ts) -> F.Column:
    """``aircraft_id|ISO timestamp`` used to name a fact key in audit output."""
    return F.concat_ws("|", aircraft_id, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))


def audit_tables(dim_aircraft: DataFrame, dim_location: DataFrame, facts: DataFrame) -> DataFrame:
    """Key violations: ``check``, ``table_name``, ``key_value``, ``n``; empty when all hold.

    Every check aggregates before it compares, so a hot key never reaches a
    join as a whole: orphan checks look at one row per distinct fact key value.
    """
    def row(check: str, table: str, key, n) -> list:
        return [F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                key.cast("string").alias("key_value"), n.cast("long").alias("n")]

    dup_aircraft = (dim_aircraft.where(F.col("aircraft_id").isNotNull())
                    .groupBy("aircraft_id").count().where(F.col("count") > 1)
                    .select(*row("dup_aircraft", "dim_aircraft", F.col("aircraft_id"), F.col("count"))))
    nulls = []
    for table, df, cols in (("dim_aircraft", dim_aircraft, ("aircraft_id",)),
                            ("dim_location", dim_location, ("region",)),
                            ("fact_aircraft_activity", facts, ("aircraft_id", "region", "timestamp"))):
        for col in cols:
            nulls.append(df.where(F.col(col).isNull()).groupBy().count()
                         .where(F.col("count") > 0)
                         .select(*row("null_key", table, F.lit(col), F.col("count"))))
    dup_fact = (facts.where(F.col("aircraft_id").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy(*FACT_KEY).count().where(F.col("count") > 1)
                .select(*row("dup_fact", "fact_aircraft_activity",
                             key_text(F.col("aircraft_id"), F.col("timestamp")), F.col("count"))))
    fact_ids = facts.where(F.col("aircraft_id").isNotNull()).groupBy("aircraft_id").count()
    orphan_aircraft = (fact_ids.join(dim_aircraft.select("aircraft_id"), "aircraft_id", "left_anti")
                       .select(*row("orphan_aircraft", "fact_aircraft_activity",
                                    F.col("aircraft_id"), F.col("count"))))
    fact_regions = facts.where(F.col("region").isNotNull()).groupBy("region").count()
    orphan_region = (fact_regions.join(dim_location.select("region"), "region", "left_anti")
                     .select(*row("orphan_region", "fact_aircraft_activity",
                                  F.col("region"), F.col("count"))))
    out = dup_aircraft
    for part in [*nulls, dup_fact, orphan_aircraft, orphan_region]:
        out = out.unionByName(part)
    return out


@dataclass
class LoadResult:
    new_aircraft: int
    new_regions: int
    new_facts: int


class Warehouse:
    """A star schema stored as Parquet folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations and readers -------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def dim_aircraft(self) -> DataFrame:
        return self.spark.read.schema(schemas.DIM_AIRCRAFT).parquet(self.path("dim_aircraft"))

    def dim_location(self) -> DataFrame:
        return self.spark.read.schema(schemas.DIM_LOCATION).parquet(self.path("dim_location"))

    def facts(self, with_date: bool = False) -> DataFrame:
        schema = T.StructType(list(schemas.FACT.fields) + [T.StructField(DATE, T.DateType())])
        df = self.spark.read.schema(schema).parquet(self.path("fact_aircraft_activity"))
        return df if with_date else df.select(*FACT_COLUMNS)

    # -- creation ---------------------------------------------------------------
    def create_tables(self) -> None:
        """Create the three tables when absent; existing tables are left alone."""
        empty = self.spark.createDataFrame
        empty([], schemas.DIM_AIRCRAFT).write.mode("ignore").parquet(self.path("dim_aircraft"))
        empty([], schemas.DIM_LOCATION).write.mode("ignore").parquet(self.path("dim_location"))
        (empty([], schemas.FACT).withColumn(DATE, F.to_date("timestamp"))
         .write.mode("ignore").partitionBy(DATE).parquet(self.path("fact_aircraft_activity")))

    def import_tables(self, dim_aircraft: DataFrame, dim_location: DataFrame,
                      facts: DataFrame | None = None) -> None:
        """Write existing star-schema tables into this (new) warehouse; facts only where they are needed."""
        dim_aircraft.select(*schemas.names(schemas.DIM_AIRCRAFT)).write.mode("errorifexists") \
            .parquet(self.path("dim_aircraft"))
        dim_location.select("region").write.mode("errorifexists").parquet(self.path("dim_location"))
        if facts is not None:
            self.import_facts(facts)

    def import_facts(self, facts: DataFrame) -> None:
        """Write a whole fact table into this warehouse, which has none yet."""
        (facts.select(*FACT_COLUMNS).withColumn(DATE, F.to_date("timestamp"))
         .sortWithinPartitions(DATE, *FACT_KEY).write.mode("errorifexists").partitionBy(DATE)
         .parquet(self.path("fact_aircraft_activity")))

    # -- loading ----------------------------------------------------------------
    def load_dimensions(self, clean: DataFrame) -> tuple[int, int]:
        """Append aircraft and regions of ``clean`` that are not stored yet."""
        aircraft = new_aircraft(clean).join(self.dim_aircraft().select("aircraft_id"),
                                            "aircraft_id", "left_anti")
        staged_aircraft = self._stage(aircraft, "dim_aircraft")
        regions = (clean.select("region").distinct()
                   .join(self.dim_location(), "region", "left_anti"))
        staged_regions = self._stage(regions, "dim_location")
        n_aircraft = staged_aircraft.count()
        n_regions = staged_regions.count()
        if n_aircraft:
            staged_aircraft.write.mode("append").parquet(self.path("dim_aircraft"))
        if n_regions:
            staged_regions.write.mode("append").parquet(self.path("dim_location"))
        return n_aircraft, n_regions

    def absent_facts(self, new_facts: DataFrame) -> DataFrame:
        """Facts of the batch whose key is not stored, reading only the batch's dates."""
        dated = (new_facts.withColumn(DATE, F.to_date("timestamp"))
                 .dropDuplicates([*FACT_KEY, DATE]))
        bounds = dated.agg(F.min(DATE).alias("lo"), F.max(DATE).alias("hi")).first()
        stored = self.facts(with_date=True).select(*FACT_KEY, DATE)
        if bounds["lo"] is not None:
            stored = stored.where(F.col(DATE).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        return dated.join(stored, [*FACT_KEY, DATE], "left_anti")

    def load_facts(self, clean: DataFrame) -> int:
        """Append facts of ``clean`` whose key is absent, after auditing them."""
        batch = facts_from_clean(clean)
        staged = self._stage(self.absent_facts(batch), "fact_aircraft_activity")
        violations = audit_tables(self.dim_aircraft(), self.dim_location(), staged.drop(DATE))
        found = violations.limit(20).collect()
        if found:
            raise AuditFailed(f"staged facts violate key rules: {found}")
        n_new = staged.count()
        if n_new:
            (staged.sortWithinPartitions(DATE, *FACT_KEY).write.mode("append").partitionBy(DATE)
             .parquet(self.path("fact_aircraft_activity")))
        return n_new

    def load(self, clean: DataFrame) -> LoadResult:
        """Create tables if absent, then load dimensions, then facts."""
        self.create_tables()
        n_aircraft, n_regions = self.load_dimensions(clean)
        n_facts = self.load_facts(clean)
        return LoadResult(n_aircraft, n_regions, n_facts)

    def rebuild_from(self, clean: DataFrame, start) -> int:
        """Replace every stored fact at or after ``start`` by the facts of ``clean``.

        Only the date partitions at or after ``start`` are rewritten (dynamic
        partition overwrite); stored rows before ``start`` in the first of
        them are kept.  Running it twice gives the same table.
        """
        self.create_tables()
        self.load_dimensions(clean)
        start_col = F.lit(start).cast("timestamp")
        rebuilt = (facts_from_clean(clean).dropDuplicates(list(FACT_KEY))
                   .where(F.col("timestamp") >= start_col))
        kept = (self.facts(with_date=True)
                .where((F.col(DATE) == F.to_date(start_col)) & (F.col("timestamp") < start_col))
                .select(*FACT_COLUMNS))
        replacement = rebuilt.unionByName(kept).withColumn(DATE, F.to_date("timestamp"))
        staged = self._stage(replacement, "fact_rebuild")
        violations = audit_tables(self.dim_aircraft(), self.dim_location(), staged.drop(DATE))
        found = violations.limit(20).collect()
        if found:
            raise AuditFailed(f"rebuilt facts violate key rules: {found}")
        n = staged.count()
        stored = self.facts(with_date=True).where(F.col(DATE) >= F.to_date(start_col)).select(DATE).distinct()
        stale = [r[DATE] for r in stored.join(staged.select(DATE).distinct(), DATE, "left_anti").collect()]
        (staged.sortWithinPartitions(DATE, *FACT_KEY).write.mode("overwrite").partitionBy(DATE)
         .option("partitionOverwriteMode", "dynamic")
         .parquet(self.path("fact_aircraft_activity")))
        for day in stale:  # a dynamic overwrite leaves dates without a rebuilt row as they are
            (staged.drop(DATE).limit(0).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.path('fact_aircraft_activity')}/{DATE}={day}"))
        return n

    def audit(self) -> DataFrame:
        return audit_tables(self.dim_aircraft(), self.dim_location(), self.facts())

    # -- staging ----------------------------------------------------------------
    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back (cuts lineage)."""
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def fact_corrections(stored: DataFrame, rebuilt: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Stored facts that differ from freshly derived facts with the same key.

    ``changed`` lists the differing columns in table order; two nulls are
    equal and doubles compare within a relative tolerance.
    """
    s = stored.select(*FACT_COLUMNS).alias("s")
    n = rebuilt.select(*FACT_COLUMNS).alias("n")
    joined = s.join(n, [F.col(f"s.{k}") == F.col(f"n.{k}") for k in FACT_KEY], "inner")

    def differs(col: str) -> F.Column:
        a, b = F.col(f"s.{col}"), F.col(f"n.{col}")
        if col in ("region", "on_ground"):
            return ~a.eqNullSafe(b)
        both = a.isNotNull() & b.isNotNull()
        close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
        return F.when(both, ~close).otherwise(a.isNull() != b.isNull())

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED_FACT_COLUMNS]))
    return (joined.select(F.col("s.aircraft_id").alias("aircraft_id"),
                          F.col("s.timestamp").alias("timestamp"),
                          changed.alias("changed"),
                          F.col("s.climb_rate").alias("stored_climb_rate"),
                          F.col("n.climb_rate").alias("new_climb_rate"))
            .where(F.size("changed") > 0))


def repaired_differences(facts: DataFrame) -> DataFrame:
    """Facts with climb rate and acceleration recomputed from the stored altitudes and speeds.

    Late loads put rows between stored ones, whose differences then refer to
    the wrong predecessor.  Both rates compare a row with the aircraft's
    previous one over whole elapsed seconds, and are null for a first row,
    with a missing value or without a full second in between.  Rows without an
    aircraft or a time have no predecessor.  Repairing twice changes nothing.
    """
    rows = ordered.previous_values(facts.select(*FACT_COLUMNS), "aircraft_id", "timestamp",
                                   ["timestamp", "altitude", "speed"], k=2)
    seconds = tracks.elapsed_seconds(F.col("timestamp"), F.col("prev1_timestamp"))
    climb = F.try_divide(F.col("altitude") - F.col("prev1_altitude"), seconds / F.lit(60.0))
    acceleration = F.try_divide((F.col("speed") - F.col("prev1_speed")) / F.lit(enrich.MPH_PER_KNOT), seconds)
    repaired = rows.withColumns({"climb_rate": climb, "acceleration": acceleration}).select(*FACT_COLUMNS)
    keyless = facts.where("aircraft_id IS NULL OR timestamp IS NULL").withColumns(
        {"climb_rate": F.lit(None).cast("double"), "acceleration": F.lit(None).cast("double")})
    return repaired.unionByName(keyless.select(*FACT_COLUMNS))


def attribute_drift(dim_aircraft: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored aircraft whose latest clean row reports another registration or type code."""
    latest = (clean.groupBy("acft_ID")
              .agg(F.max_by(F.struct("registration", "type_code"), "timestamp").alias("_l"))
              .select(F.col("acft_ID").alias("aircraft_id"),
                      F.col("_l.registration").alias("latest_registration"),
                      F.col("_l.type_code").alias("latest_type_code")))
    stored = dim_aircraft.select("aircraft_id",
                                 F.col("registration").alias("stored_registration"),
                                 F.col("type_code").alias("stored_type_code"))
    joined = stored.join(latest, "aircraft_id", "inner")
    drift = (~F.col("stored_registration").eqNullSafe(F.col("latest_registration"))
             | ~F.col("stored_type_code").eqNullSafe(F.col("latest_type_code")))
    return joined.where(drift).select("aircraft_id", "stored_registration", "latest_registration",
                                      "stored_type_code", "latest_type_code")
