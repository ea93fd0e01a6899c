"""Landed snapshot files: listing, file-level checks, parsing and unnesting.

A landing table has one row per landed file: ``file_name`` (relative to the
landing folder), ``landed_at`` and the raw ``body`` bytes.  A file name may be
listed more than once; such rows are copies of one file, so every stage treats
a file name as one file whose landing time is the earliest listed.

Bodies are parsed exactly once into Spark's ``VARIANT`` type, which keeps the
difference between an absent key and an explicit JSON null and lets numeric
text be read as a number, both of which validation depends on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.plans.sizing import broadcast_if_small

SNAPSHOT_NAME_PART = "aircraft_"

# File-level quarantine reasons, in the order they are checked.
QUARANTINE_REASONS = ("not_snapshot_name", "empty", "bad_utf8", "bad_json", "no_ac", "no_now")

NUMERIC_VARIANT_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# Repeated file names seen in one landing table are usually a handful; this many
# can still be broadcast.  Beyond it, repeated rows are collapsed by a shuffle.
MAX_BROADCAST_REPEATED_NAMES = 200_000


def read_landing_table(spark, path: str) -> DataFrame:
    """Read a landing table (``file_name``, ``landed_at``, ``body``) from Parquet."""
    return spread(spark.read.parquet(path).select("file_name", "landed_at", "body"))


def spread(landing: DataFrame) -> DataFrame:
    """Give parsing every core when the scan yields fewer splits than there are cores.

    A large landing table already has far more splits than cores and is left
    alone; a small one (a few row groups) is spread round-robin, which moves
    little data and keeps JSON parsing from running on one or two cores.
    """
    try:
        cores = landing.sparkSession.sparkContext.defaultParallelism
        splits = landing.rdd.getNumPartitions()
    except Exception:
        return landing
    if splits >= cores:
        return landing
    return landing.repartition(cores)


def distinct_files(landing: DataFrame,
                   max_broadcast_names: int = MAX_BROADCAST_REPEATED_NAMES) -> DataFrame:
    """One row per file name with its earliest ``landed_at`` and its body.

    Only the file-name column is shuffled to find names listed more than once.
    Rows of unrepeated names pass through without moving their bodies; only the
    rows of repeated names are collapsed, with map-side combining, so a file
    listed many times never lands in one task as a whole.
    """
    repeated = (landing.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1)
                .select("file_name"))
    repeated = broadcast_if_small(repeated, max_broadcast_names)
    single = landing.join(repeated, "file_name", "left_anti")
    collapsed = (landing.join(repeated, "file_name", "left_semi")
                 .groupBy("file_name")
                 .agg(F.min("landed_at").alias("landed_at"),
                      F.min_by("body", "landed_at").alias("body")))
    return single.unionByName(collapsed)


def name_matches(file_name: Column) -> Column:
    """A snapshot is a file directly in the landing folder whose name contains ``aircraft_``."""
    return (~file_name.contains("/")) & file_name.contains(SNAPSHOT_NAME_PART)


def body_text(body: Column) -> Column:
    return body.cast("string")


def scan_files(landing: DataFrame) -> DataFrame:
    """Per distinct file name: picked up by name, readable as UTF-8, and size.

    Works on narrow per-row columns and collapses repeated names afterwards, so
    bodies are never shuffled.
    """
    matched = name_matches(F.col("file_name"))
    per_row = landing.select(
        "file_name",
        matched.alias("matched"),
        (matched & F.is_valid_utf8(body_text(F.col("body")))).alias("readable"),
        F.length("body").cast("long").alias("n_bytes"),
    )
    return (per_row.groupBy("file_name")
            .agg(F.bool_or("matched").alias("matched"),
                 F.bool_and("readable").alias("readable"),
                 F.max("n_bytes").alias("n_bytes")))


def classify_files(files: DataFrame) -> DataFrame:
    """Parse each body once and decide whether the file can be read as a snapshot.

    Adds ``reason`` (null for readable snapshots, otherwise the first failing
    quarantine reason), ``snapshot_ms`` (the document's ``now``) and ``ac`` (its
    report array as ``array<variant>``; null unless the file is read).
    """
    name_ok = name_matches(F.col("file_name"))
    utf8_ok = F.is_valid_utf8(body_text(F.col("body")))
    text, blank = body_text(F.col("body")), F.lit(" \t\n\r")
    parsed = files.select(
        "file_name", "landed_at",
        name_ok.alias("_name_ok"),
        (F.length("body") == 0).alias("_empty"),
        utf8_ok.alias("_utf8_ok"),
        # In brackets, text after the first document makes more elements or no JSON at all.
        F.when(name_ok & utf8_ok, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))).alias("_docs"),
        (F.startswith(F.ltrim(text, blank), F.lit("{")) & F.endswith(F.rtrim(text, blank), F.lit("}"))).alias("_braces"),
    )
    docs = F.col("_docs")
    now_v = F.try_variant_get(docs, "$[0].now", "variant")
    # Each part of the document is taken out once, before the reasons look at it.
    read = parsed.select(
        "file_name", "landed_at", "_name_ok", "_empty", "_utf8_ok",
        (docs.isNotNull() & F.col("_braces") & F.try_variant_get(docs, "$[1]", "variant").isNull()).alias("_is_object"),
        F.coalesce(F.schema_of_variant(now_v).rlike(NUMERIC_VARIANT_PATTERN), F.lit(False)).alias("_now_numeric"),
        F.try_variant_get(docs, "$[0].now", "double").alias("_now"),
        F.try_variant_get(docs, "$[0].ac", "array<variant>").alias("_ac"),
    )
    reason = (F.when(~F.col("_name_ok"), F.lit("not_snapshot_name"))
              .when(F.col("_empty"), F.lit("empty"))
              .when(~F.col("_utf8_ok"), F.lit("bad_utf8"))
              .when(~F.col("_is_object"), F.lit("bad_json"))
              .when(F.col("_ac").isNull(), F.lit("no_ac"))
              .when(~F.col("_now_numeric"), F.lit("no_now")))
    classified = read.select("file_name", "landed_at", reason.alias("reason"), "_now", "_ac")
    return classified.select(
        "file_name", "landed_at", "reason",
        F.when(F.col("reason").isNull(), F.col("_now")).alias("snapshot_ms"),
        F.when(F.col("reason").isNull(), F.col("_ac")).alias("ac"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Files that cannot be read as snapshots, each with its reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "landed_at", "reason"))


def read_files(classified: DataFrame) -> DataFrame:
    """Files that are read as snapshots.

    Selected through an outer generator and a filter on its output: a plain
    filter, or an inner generator (which implies one), would be pushed below
    the projection that parses each body and parse it a second time.
    """
    keep = F.explode_outer(F.when(F.col("reason").isNull(), F.array(F.lit(True))))
    return (classified.select("*", keep.alias("_read"))
            .where(F.col("_read").isNotNull()).drop("_read", "reason"))


def explode_reports(read: DataFrame) -> DataFrame:
    """One row per element of each read snapshot's ``ac`` array.

    Columns: ``source_file``, ``landed_at``, ``snapshot_ms``, ``report_pos``
    (0-based index) and ``report`` (the element as a variant).  An empty or
    null array gives no rows.  The outer generator keeps the optimizer from
    pushing an implied ``size(ac) > 0`` filter (and a second parse) below the
    parsing projection; the filter on its output does the same job after it.
    """
    return read.select(
        F.col("file_name").alias("source_file"),
        "landed_at", "snapshot_ms",
        F.posexplode_outer("ac").alias("report_pos", "report"),
    ).where(F.col("report_pos").isNotNull()).withColumn(
        "report_pos", F.col("report_pos").cast("int"))


def landed_reports(landing: DataFrame) -> DataFrame:
    """Every report of every readable snapshot, from a raw landing table.

    ``ac`` is null for files that are not read, so unnesting alone drops them.
    """
    return explode_reports(classify_files(distinct_files(landing)))


def snapshot_counts(read: DataFrame) -> DataFrame:
    """Per read snapshot: its ``now``, number of reports and distinct non-null hex values."""
    hexes = F.transform("ac", lambda r: F.try_variant_get(r, "$.hex", "string"))
    return read.select(
        F.col("file_name").alias("source_file"),
        "snapshot_ms",
        F.size("ac").alias("n_aircraft"),
        F.size(F.array_distinct(F.array_compact(hexes))).alias("n_distinct_hex"),
    )


#: Report fields that validation reads.
USED_FIELDS = ("hex", "flight", "r", "t", "desc", "ownOp", "category", "seen", "seen_pos", "lat", "lon", "rr_lat", "rr_lon",
               "lastPosition", "alt_baro", "alt_geom", "track", "gs", "baro_rate", "geom_rate", "squawk", "emergency")


def field_drift(landing: DataFrame) -> DataFrame:
    """Per UTC day of the snapshot: the fields of its reports, with their JSON types.

    ``share`` is the share of the day's reports that have the field with that
    type, ``is_new`` tells that no earlier day had it, and ``is_used`` that
    validation reads the field.  Snapshots dated outside the years 1 to 9999
    are left out.
    """
    ms = F.col("snapshot_ms").try_cast("long")
    dated = ms.between(-62_135_596_800_000, 253_402_300_799_999)
    entries = F.map_entries(F.try_variant_get("report", "$", "map<string,variant>"))
    # Only the name of a value's type leaves the report, so values are neither copied nor looked at again.
    types = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), F.regexp_extract(F.schema_of_variant(e["value"]), "^[A-Z]+", 0).alias("type")))
    # Each report also gives one entry without a field, so the day's reports are counted in the same pass.
    all_types = F.concat(F.coalesce(types, F.array()), F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type"))))
    # A filter on the snapshot's time would be pushed below the parsing projection and parse each body again, one on the generator's output is not.
    listed = landed_reports(landing).select(F.to_date(F.timestamp_millis(F.when(dated, ms))).alias("day"), F.explode_outer(F.when(dated, all_types)).alias("_e"))
    kind = F.col("_e.type")
    named = (F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
             .when(kind == "ARRAY", "array").when(kind == "OBJECT", "object").otherwise("number"))
    counts = (listed.where(F.col("_e").isNotNull()).groupBy("day", F.col("_e.field").alias("field"), F.when(F.col("_e.field").isNotNull(), named).alias("json_type"))
              .agg(F.count(F.lit(1)).alias("n_reports")))
    reports = F.max(F.when(F.col("field").isNull(), F.col("n_reports"))).over(Window.partitionBy("day"))
    first_day = F.min("day").over(Window.partitionBy("field", "json_type"))
    return counts.withColumns({"share": F.col("n_reports") / reports, "is_new": F.col("day") == first_day}).where("field IS NOT NULL").select(
        "day", "field", "json_type", "n_reports", "share", "is_new", F.col("field").isin(*USED_FIELDS).alias("is_used"))
