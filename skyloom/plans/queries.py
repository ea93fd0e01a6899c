"""Ready-made jobs over a folder of tables, each returning its result DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
landing table ``snapshot_files.parquet`` and the stored star schema
(``dim_aircraft``, ``dim_location``, ``fact_aircraft_activity``).  Jobs that
write (validation runs, clean runs, warehouse loads) write below a fresh folder
of the session's lake (see :mod:`skyloom.session`) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.operators import (active_sketches, activity, aircraft_class, attribute_history, normalize, physical_tracks, reports,
                               routes, tracks, warehouse)
from skyloom.operators.warehouse import Warehouse
from skyloom.plans import refresh, schedule, stages
from skyloom.session import configure, new_run_folder
from skyloom.sources import archive, snapshots
from skyloom.sources.runs import write_run

# The validation clock of the stored snapshot week: 2026-03-09T00:00:00Z.
AS_OF_MS = 1773014400000
# Start of the snapshot week, from which facts are rebuilt.
REBUILD_START = "2026-03-02 00:00:00"
SNAPSHOT_WEEK = ("2026-03-02", "2026-03-08")
# The stored facts begin four weeks before it.
BASELINE_START = "2026-02-02"


# -- shared plumbing ---------------------------------------------------------------

def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return snapshots.read_landing_table(spark, f"{tables_dir.rstrip('/')}/snapshot_files.parquet")


def _validated_run(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    lake = new_run_folder(spark, "lake")
    return lake, stages.run_validate(spark, landing(spark, tables_dir), lake, AS_OF_MS)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, _ = _validated_run(spark, tables_dir)
    return stages.clean_of(spark, stages.run_transform(spark, lake))


def _clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same clean rows, built as they are read: for a single pass over a few of their columns."""
    lake, _ = _validated_run(spark, tables_dir)
    return stages.clean_tracks(stages.all_validated(spark, lake))


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.landed_reports(landing(spark, tables_dir))


def _stored_warehouse(spark: SparkSession, tables_dir: str, with_facts: bool = True) -> Warehouse:
    """A new warehouse holding a copy of the stored star schema, or of its dimensions only."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.import_tables(table(spark, tables_dir, "dim_aircraft"),
                     table(spark, tables_dir, "dim_location"),
                     table(spark, tables_dir, "fact_aircraft_activity") if with_facts else None)
    return wh


def _snapshot_time() -> Column:
    """The instant of ``snapshot_ms``; null outside the years 1 to 9999."""
    ms = F.col("snapshot_ms").try_cast("long")
    return F.timestamp_millis(F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms))


# -- landed files and reports ---------------------------------------------------------

def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file: picked up by name, readable as UTF-8, size in bytes."""
    return snapshots.scan_files(landing(spark, tables_dir))


def snapshot_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per aircraft report of each readable snapshot, with its key count."""
    reps = _reports(spark, tables_dir)
    return reps.select("source_file", "snapshot_ms", "report_pos",
                       normalize.field("hex", "string").alias("hex"),
                       F.size(F.try_variant_get("report", "$", "map<string,variant>"))
                       .alias("n_keys"))


def snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and distinct addresses in each readable snapshot."""
    files = snapshots.classify_files(snapshots.distinct_files(landing(spark, tables_dir)))
    return snapshots.snapshot_counts(snapshots.read_files(files))


def project_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity fields of every report, callsign trimmed."""
    return _reports(spark, tables_dir).select("source_file", "report_pos",
                                              *normalize.identity_columns())


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time in epoch ms of every report."""
    return _reports(spark, tables_dir).select(
        "source_file", "report_pos", normalize.event_time(F.col("snapshot_ms")).alias("timestamp"))


def reported_climb_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported vertical rate: barometric when its key exists, else geometric."""
    return _reports(spark, tables_dir).select(
        "source_file", "report_pos", normalize.reported_climb_rate().alias("climb_rate"))


def ground_altitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Altitude with the ground marker as zero, and the on-ground flag."""
    return _reports(spark, tables_dir).select("source_file", "report_pos",
                                              *normalize.ground_altitude())


def resolve_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every report from exactly one source."""
    return _reports(spark, tables_dir).select("source_file", "report_pos",
                                              *normalize.resolve_position())


# -- validation ------------------------------------------------------------------

def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reports of a validation run written below the lake."""
    _, run = _validated_run(spark, tables_dir)
    return stages.validated_of(spark, run)


def reject_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reports, with all failed rules, written beside the accepted ones."""
    _, run = _validated_run(spark, tables_dir)
    return stages.rejected_of(spark, run)


def quarantine_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that cannot be read as snapshots, with the reason."""
    _, run = _validated_run(spark, tables_dir)
    return stages.quarantined_of(spark, run)


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reports per primary reason."""
    _, run = _validated_run(spark, tables_dir)
    return (stages.rejected_of(spark, run).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n")))


def data_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the snapshot: reports by status (valid or primary reason) and share."""
    _, run = _validated_run(spark, tables_dir)
    checked = spark.read.schema(stages.CHECKED).parquet(run).where(
        F.col("status").isin(stages.STATUS_VALID, stages.STATUS_REJECTED))
    day = F.to_date(_snapshot_time())
    status = F.when(F.col("status") == stages.STATUS_VALID, F.lit("valid")).otherwise(F.col("reason"))
    counts = checked.groupBy(day.alias("day"), status.alias("status")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))


def file_landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from each read snapshot's poll time to its landing; late beyond an hour."""
    files = snapshots.read_files(snapshots.classify_files(
        snapshots.distinct_files(landing(spark, tables_dir))))
    poll = _snapshot_time()
    latency = F.expr("(unix_micros(landed_at) - unix_micros(poll_ts)) div 1000")
    return (files.select("file_name", poll.alias("poll_ts"), "landed_at")
            .withColumn("latency_ms", latency)
            .withColumn("late", F.col("latency_ms") > F.lit(activity.LATE_FILE_MS)))


def feed_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields, with which JSON types, the feed's reports carried each day."""
    return snapshots.field_drift(landing(spark, tables_dir))


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reports' event times as UTC instants and whole epoch milliseconds."""
    _, run = _validated_run(spark, tables_dir)
    valid = stages.validated_of(spark, run)
    ts = tracks.normalize_timestamp(valid, out="event_ts")
    return ts.select("source_file", "report_pos", "event_ts",
                     F.unix_millis("event_ts").alias("event_ms"))


# -- tracks ------------------------------------------------------------------------

def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean track table of a validate and transform run."""
    return _clean(spark, tables_dir)


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving report per (acft_ID, millisecond event time) with its lineage."""
    _, run = _validated_run(spark, tables_dir)
    deduped = tracks.dedupe_observations(tracks.normalize_timestamp(stages.validated_of(spark, run)))
    return deduped.select("acft_ID", "timestamp", "source_file", "snapshot_ms", "report_pos")


def sort_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated observations in (acft_ID, timestamp) order with their position."""
    return tracks.sort_tracks(_clean(spark, tables_dir).select("acft_ID", "timestamp"))


def _clean_columns(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return _clean(spark, tables_dir).select("acft_ID", "timestamp", *cols)


def time_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_columns(spark, tables_dir, "time_delta_s")


def computed_climb_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_columns(spark, tables_dir, "computed_climb_rate_fpm")


def acceleration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_columns(spark, tables_dir, "acceleration_kts_per_s")


def heading_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_columns(spark, tables_dir, "heading_change_deg")


def convert_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_columns(spark, tables_dir, "speed_mph")


def classify_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_columns(spark, tables_dir, "type_code", "aircraft_type")


def assign_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_columns(spark, tables_dir, "region")


def region_altitude_flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean altitude and observations per region, straight from the landed snapshots."""
    clean = _clean(spark, tables_dir)
    return clean.groupBy("region").agg(F.avg("alt_baro").alias("avg_altitude"),
                                       F.count(F.lit(1)).alias("n_rows"))


def duplicate_report_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: accepted reports, clean rows, and the share removed as repeats."""
    lake, run = _validated_run(spark, tables_dir)
    valid = stages.validated_of(spark, run)
    clean = stages.clean_of(spark, stages.run_transform(spark, lake))
    valid_day = F.to_date(F.timestamp_millis(F.col("timestamp").cast("long")))
    v = valid.groupBy(valid_day.alias("day")).agg(F.count(F.lit(1)).alias("n_valid"))
    c = clean.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n_clean"))
    joined = v.join(c, "day", "left").fillna(0, ["n_clean"])
    return joined.withColumn("dup_share", F.lit(1.0) - F.col("n_clean") / F.col("n_valid"))


# -- analytics over clean tracks --------------------------------------------------------

def position_source_mix(spark, tables_dir):
    return activity.position_source_mix(_clean_rows(spark, tables_dir))


def altitude_band_histogram(spark, tables_dir):
    return activity.altitude_band_histogram(_clean_rows(spark, tables_dir))


def speed_percentiles_by_type(spark, tables_dir):
    return activity.speed_percentiles_by_type(_clean_rows(spark, tables_dir))


def approx_altitude_quantiles_by_region(spark, tables_dir):
    return activity.approx_altitude_quantiles_by_region(_clean(spark, tables_dir))


def approx_distinct_aircraft_by_day(spark, tables_dir):
    return activity.approx_distinct_aircraft_by_day(_clean_rows(spark, tables_dir))


def hourly_active_aircraft(spark, tables_dir):
    return activity.hourly_active_aircraft(_clean_rows(spark, tables_dir))


def daily_class_region_counts(spark, tables_dir):
    return activity.daily_class_region_counts(_clean_rows(spark, tables_dir))


def emergency_squawk_events(spark, tables_dir):
    return activity.emergency_squawk_events(_clean(spark, tables_dir))


def sample_observations(spark, tables_dir):
    return activity.sample_observations(_clean(spark, tables_dir))


def top_fastest_aircraft(spark, tables_dir):
    return activity.top_fastest_aircraft(_clean(spark, tables_dir))


def busiest_aircraft(spark, tables_dir):
    return activity.busiest_aircraft(_clean(spark, tables_dir))


def distance_flown_per_day(spark, tables_dir):
    return activity.distance_flown_per_day(_clean(spark, tables_dir))


def coverage_gaps(spark, tables_dir):
    return activity.coverage_gaps(_clean(spark, tables_dir))


def shared_address_suspects(spark, tables_dir):
    return activity.shared_address_suspects(_clean(spark, tables_dir))


def takeoff_landing_events(spark, tables_dir):
    return activity.takeoff_landing_events(_clean(spark, tables_dir))


def region_transitions(spark, tables_dir):
    return activity.region_transitions(_clean(spark, tables_dir))


def callsign_changes(spark, tables_dir):
    return activity.callsign_changes(_clean(spark, tables_dir))


def flight_segments(spark, tables_dir):
    return activity.flight_segments(_clean(spark, tables_dir))


def loiter_segments(spark, tables_dir):
    return activity.loiter_segments(_clean(spark, tables_dir))


def formation_pairs(spark, tables_dir):
    return activity.formation_pairs(_clean(spark, tables_dir))


def aircraft_daily_summary(spark, tables_dir):
    """Per aircraft and day: observations, first and last seen, top altitude, distance, regions."""
    return activity.aircraft_daily_summary(_clean(spark, tables_dir))


def region_dwell_time(spark, tables_dir):
    """Per region and day: aircraft-hours spent there and aircraft seen."""
    return activity.region_dwell_time(_clean(spark, tables_dir))


def ml_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table, written as a run-stamped ``ml_features`` dataset and read back."""
    lake, _ = _validated_run(spark, tables_dir)
    clean = stages.clean_of(spark, stages.run_transform(spark, lake))
    features = activity.ml_feature_table(clean)
    path = write_run(features, lake, "ml_features")
    return spark.read.schema(features.schema).parquet(path)


def placeholder_track_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted report assigned to a physical track within its (possibly shared) address."""
    _, run = _validated_run(spark, tables_dir)
    return physical_tracks.separate_tracks(stages.validated_of(spark, run))


def track_separation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many aircraft stand behind each suspected shared address per day, and each one's share of reports."""
    lake, run = _validated_run(spark, tables_dir)
    clean = stages.clean_tracks(stages.all_validated(spark, lake))
    suspects = activity.shared_address_suspects(clean).select("acft_ID")
    return physical_tracks.track_shares(stages.validated_of(spark, run).join(suspects, "acft_ID", "left_semi"))


def frequent_region_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of regions, of any length, that at least one in a hundred flights between regions share."""
    _, run = _validated_run(spark, tables_dir)
    return routes.frequent_region_routes(stages.validated_of(spark, run))


def segment_profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion features of every flight segment, from which flight profiles are told apart."""
    return activity.segment_features(_clean(spark, tables_dir))


def flight_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight segments with motion features, labelled ground, orbit, low-level or transit."""
    from skyloom.operators import behaviour
    return behaviour.segment_profiles(_clean(spark, tables_dir))


def activity_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation's robust z-score against its aircraft class, and the feature behind it."""
    from skyloom.operators import behaviour
    return behaviour.anomaly_scores(_clean(spark, tables_dir))


def predict_aircraft_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft's class as predicted from its speeds and altitudes, beside the one the dimension lists."""
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir, with_facts=False)
    wh.load_dimensions(clean)
    return aircraft_class.predict_classes(clean, wh.dim_aircraft())


# -- star schema -------------------------------------------------------------------

def aircraft_count_by_type(spark, tables_dir):
    return reports.aircraft_count_by_type(table(spark, tables_dir, "dim_aircraft"))


def avg_altitude_by_region(spark, tables_dir):
    return reports.avg_altitude_by_region(table(spark, tables_dir, "fact_aircraft_activity"))


def speed_stats_by_type(spark, tables_dir):
    return reports.speed_stats_by_type(table(spark, tables_dir, "fact_aircraft_activity"),
                                       table(spark, tables_dir, "dim_aircraft"))


def fact_join_aircraft(spark, tables_dir):
    return reports.fact_join_aircraft(table(spark, tables_dir, "fact_aircraft_activity"),
                                      table(spark, tables_dir, "dim_aircraft"))


def key_integrity_audit(spark, tables_dir):
    return warehouse.audit_tables(table(spark, tables_dir, "dim_aircraft"),
                                  table(spark, tables_dir, "dim_location"),
                                  table(spark, tables_dir, "fact_aircraft_activity"))


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table after loading the snapshot week's clean tracks into the stored schema."""
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir)
    wh.load(clean)
    return wh.facts()


def load_dim_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir, with_facts=False)
    wh.load_dimensions(clean)
    return wh.dim_aircraft()


def load_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir, with_facts=False)
    wh.load_dimensions(clean)
    return wh.dim_location()


def post_load_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir)
    wh.load(clean)
    return reports.speed_stats_by_type(wh.facts(), wh.dim_aircraft())


def aircraft_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with the registration, type and class its aircraft had then, from a stored history of changes."""
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir)
    periods = attribute_history.attribute_periods(clean, table(spark, tables_dir, "dim_aircraft"))
    stored = spark.read.schema(periods.schema).parquet(write_run(periods, wh.root, "aircraft_attributes"))
    wh.load(clean)
    return attribute_history.attributes_at(wh.facts(), stored)


def stored_aircraft_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different aircraft active in every range of days and region, from stored daily sketches."""
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir)
    wh.load(clean)
    sketches = active_sketches.daily_sketches(wh.facts())
    stored = spark.read.schema(sketches.schema).parquet(write_run(sketches, wh.root, "active_aircraft"))
    return active_sketches.active_aircraft_by_range(stored, BASELINE_START, SNAPSHOT_WEEK[1])


def rebuild_snapshot_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table after replacing every stored fact of the snapshot week by rebuilt ones."""
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir)
    wh.rebuild_from(clean, REBUILD_START)
    return wh.facts()


def repair_stored_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table, rewritten with climb rates and accelerations that fit its present rows."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.import_facts(warehouse.repaired_differences(table(spark, tables_dir, "fact_aircraft_activity")))
    return wh.facts()


def regional_activity_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where aircraft classes were unusually active or absent in the snapshot week."""
    clean = _clean(spark, tables_dir)
    wh = _stored_warehouse(spark, tables_dir)
    wh.load(clean)
    return reports.activity_surges(wh.facts(), wh.dim_aircraft(), *SNAPSHOT_WEEK)


def late_fact_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return warehouse.fact_corrections(table(spark, tables_dir, "fact_aircraft_activity"),
                                      warehouse.facts_from_clean(clean))


def dim_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.attribute_drift(table(spark, tables_dir, "dim_aircraft"),
                                     _clean(spark, tables_dir))


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full refresh into a copy of the stored schema; the mean-altitude report."""
    wh = _stored_warehouse(spark, tables_dir)
    result = refresh.refresh(spark, landing(spark, tables_dir), new_run_folder(spark, "lake"),
                             wh.root, AS_OF_MS)
    return spark.read.parquet(result.report_paths["avg_altitude_by_region"])


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows read, failed and written by each stage of one refresh."""
    wh = _stored_warehouse(spark, tables_dir)
    result = refresh.refresh(spark, landing(spark, tables_dir), new_run_folder(spark, "lake"),
                             wh.root, AS_OF_MS)
    return result.metrics


def scheduled_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after one refresh per landing day, each with its own clock, on a copy of the stored schema."""
    wh = _stored_warehouse(spark, tables_dir)
    schedule.refresh_landed_days(spark, landing(spark, tables_dir), new_run_folder(spark, "lake"), wh.root)
    return wh.facts()


def archive_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay archive after archiving every landed file (partitioned by landing date)."""
    root = new_run_folder(spark, "archive")
    archive.append_to_archive(spark, landing(spark, tables_dir), root)
    return archive.read_archive(spark, root)



# -- increments and streams ---------------------------------------------------------


def incremental_track_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tracks built one landing day at a time, never rewriting stored rows."""
    from skyloom.operators.track_store import TrackStore
    lake, run = _validated_run(spark, tables_dir)
    valid = stages.validated_with_landing(spark, run)
    store = TrackStore(spark, f"{lake}/incremental_tracks")
    landing_day = F.to_date("landed_at")
    days = sorted(r[0] for r in valid.select(landing_day).distinct().collect())
    for day in days:
        increment = valid.where(landing_day == F.lit(day)).drop("landed_at")
        store.append(tracks.normalize_timestamp(increment))
    return store.clean()
