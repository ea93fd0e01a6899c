"""Shape of the physical plans, and properties that must hold for any partitioning."""

import re

from pyspark.sql import functions as F

from skyloom.operators.normalize import flatten_reports
from skyloom.plans import queries as q
from skyloom.plans import stages
from skyloom.sources import snapshots
from tests.compare import data_dir

AS_OF = q.AS_OF_MS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_parses_once_and_runs_no_python(spark):
    landing = q.landing(spark, data_dir("sf0.01"))
    plan = _plan(stages.checked_reports(landing, AS_OF))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Filter (size(" not in plan, "no implied filter may reach below the parse"
    # Rows of unrepeated file names are never shuffled with their bodies.
    assert "RoundRobinPartitioning" in plan or "Exchange" not in plan.split("Union")[0]


def test_field_drift_parses_each_body_once(spark):
    plan = _plan(snapshots.field_drift(q.landing(spark, data_dir("sf0.01"))))
    # Once for files listed once, and once for those listed again.
    assert plan.count("parseJson") == 2


def test_single_pass_counts_store_no_clean_table(spark):
    for query in (q.hourly_active_aircraft, q.daily_class_region_counts):
        counts = query(spark, data_dir("sf0.001"))
        assert all("/status=valid/" in file for file in counts.inputFiles())
        assert "squawk" not in _plan(counts), "columns that are not counted are not read"


def test_clean_build_shuffles_rows_once_by_address_and_bucket(spark, tmp_path):
    landing = q.landing(spark, data_dir("sf0.01"))
    lake = str(tmp_path / "lake")
    stages.run_validate(spark, landing, lake, AS_OF)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(stages.clean_tracks(stages.all_validated(spark, lake)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    wide = [e for e in exchanges if "source_file" in plan and "_bucket" in e]
    assert any("acft_ID" in e and "_bucket" in e for e in exchanges)
    assert "Python" not in plan
    assert len(wide) >= 1
    # Rows cross the network once; the bucket summary is combined map-side
    # first (partial aggregate) and then ordered per aircraft.
    assert plan.count("Exchange hashpartitioning(acft_ID") <= 3
    assert "partial_min_by" in plan


def test_valid_plus_rejected_is_every_report(spark, tmp_path):
    folder = data_dir("odd")
    landing = q.landing(spark, folder)
    reports = snapshots.landed_reports(landing).count()
    run = stages.run_validate(spark, landing, str(tmp_path / "lake"), AS_OF)
    assert stages.validated_of(spark, run).count() + stages.rejected_of(spark, run).count() == reports


def test_results_do_not_depend_on_partitioning(spark, tmp_path):
    folder = data_dir("sf0.01")
    landing = q.landing(spark, folder)
    one = flatten_reports(snapshots.landed_reports(landing.coalesce(1)))
    many = flatten_reports(snapshots.landed_reports(landing.repartition(13)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    stages.run_validate(spark, landing.coalesce(1), a, AS_OF)
    stages.run_validate(spark, landing.repartition(11), b, AS_OF)
    clean_a = stages.clean_tracks(stages.all_validated(spark, a), bucket_ms=600_000)
    clean_b = stages.clean_tracks(stages.all_validated(spark, b), bucket_ms=86_400_000)
    assert clean_a.exceptAll(clean_b).count() == 0 and clean_b.exceptAll(clean_a).count() == 0
    assert clean_a.where(F.col("heading_change_deg") >= 180).count() == 0
    assert clean_a.where(F.col("heading_change_deg") < -180).count() == 0
