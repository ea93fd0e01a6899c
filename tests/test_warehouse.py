"""Idempotent star-schema loads, the key audit, rebuilds and corrections."""

import pytest
from pyspark.sql import functions as F

from skyloom import schemas
from skyloom.operators import warehouse
from skyloom.operators.warehouse import AuditFailed, Warehouse
from skyloom.plans import queries as q
from skyloom.plans import stages
from tests.compare import data_dir


@pytest.fixture(scope="module")
def week(spark):
    folder = data_dir("sf0.01")
    lake, _ = q._validated_run(spark, folder)
    clean = stages.clean_of(spark, stages.run_transform(spark, lake))
    return folder, clean


def _stored(spark, folder, root):
    wh = Warehouse(spark, root)
    wh.import_tables(q.table(spark, folder, "dim_aircraft"), q.table(spark, folder, "dim_location"),
                     q.table(spark, folder, "fact_aircraft_activity"))
    return wh


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_is_idempotent_and_keeps_stored_rows(spark, week, tmp_path):
    folder, clean = week
    stored_facts = q.table(spark, folder, "fact_aircraft_activity")
    wh = _stored(spark, folder, str(tmp_path / "wh"))
    first = wh.load(clean)
    after_one = wh.facts()
    second = wh.load(clean)
    assert second.new_facts == 0 and second.new_aircraft == 0 and second.new_regions == 0
    assert _same(after_one, wh.facts())
    new_keys = (warehouse.facts_from_clean(clean).select("aircraft_id", "timestamp")
                .join(stored_facts.select("aircraft_id", "timestamp"),
                      ["aircraft_id", "timestamp"], "left_anti"))
    assert first.new_facts == new_keys.count()
    assert after_one.count() == stored_facts.count() + first.new_facts
    assert stored_facts.select(*warehouse.FACT_COLUMNS).exceptAll(after_one).count() == 0
    assert wh.audit().count() == 0


def test_dimension_rows_never_change(spark, week, tmp_path):
    folder, clean = week
    wh = _stored(spark, folder, str(tmp_path / "wh"))
    wh.load_dimensions(clean)
    stored = q.table(spark, folder, "dim_aircraft")
    dims = wh.dim_aircraft()
    assert stored.exceptAll(dims).count() == 0
    assert dims.select("aircraft_id").distinct().count() == dims.count()
    ids = clean.select(F.col("acft_ID").alias("aircraft_id")).distinct()
    assert ids.join(dims, "aircraft_id", "left_anti").count() == 0


def test_interrupted_load_resumes_to_the_same_table(spark, week, tmp_path):
    folder, clean = week
    whole = _stored(spark, folder, str(tmp_path / "whole"))
    whole.load(clean)
    broken = _stored(spark, folder, str(tmp_path / "broken"))
    broken.load_dimensions(clean)
    partial = broken.absent_facts(warehouse.facts_from_clean(clean))
    first_day = partial.agg(F.min(warehouse.DATE)).first()[0]
    (partial.where(F.col(warehouse.DATE) == first_day).write.mode("append")
     .partitionBy(warehouse.DATE).parquet(broken.path("fact_aircraft_activity")))
    broken.load(clean)
    assert _same(whole.facts(), broken.facts())
    assert broken.audit().count() == 0


def test_audit_gates_orphans(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    row = [("ae0001", "Narnia", None, None, None, None, None, None, None, None, None, None, None,
            None, None, None, None, None, None, None, None, None, None, None, None, None,
            "transport", "Narnia")]
    clean = spark.createDataFrame(
        [r[:16] + ("2026-03-02 00:00:00",) + r[17:] for r in row], schemas.CLEAN.simpleString()
        .replace("timestamp:timestamp", "timestamp:string")).withColumn(
        "timestamp", F.col("timestamp").cast("timestamp"))
    with pytest.raises(AuditFailed):
        wh.load_facts(clean)
    assert wh.facts().count() == 0


def test_audit_reports_violations(spark):
    dims = spark.createDataFrame([("a", None, None, "x"), ("a", None, None, "x")],
                                 schemas.DIM_AIRCRAFT)
    locs = spark.createDataFrame([("CONUS",)], schemas.DIM_LOCATION)
    facts = spark.createDataFrame(
        [("a", "CONUS", "2026-03-02 00:00:00"), ("a", "CONUS", "2026-03-02 00:00:00"),
         ("b", "Mars", "2026-03-02 00:00:01")], "aircraft_id string, region string, ts string"
    ).select("aircraft_id", "region", F.col("ts").cast("timestamp").alias("timestamp"))
    found = {(r.check, r.key_value): r.n for r in warehouse.audit_tables(dims, locs, facts).collect()}
    assert found == {("dup_aircraft", "a"): 2,
                     ("dup_fact", "a|2026-03-02T00:00:00.000Z"): 2,
                     ("orphan_aircraft", "b"): 1, ("orphan_region", "Mars"): 1}


def test_rebuild_replaces_the_week_and_is_idempotent(spark, week, tmp_path):
    folder, clean = week
    wh = _stored(spark, folder, str(tmp_path / "wh"))
    wh.rebuild_from(clean, "2026-03-02 00:00:00")
    once = spark.createDataFrame(wh.facts().collect(), schemas.FACT)
    start = F.lit("2026-03-02 00:00:00").cast("timestamp")
    stored = q.table(spark, folder, "fact_aircraft_activity").select(*warehouse.FACT_COLUMNS)
    expected = stored.where(F.col("timestamp") < start).unionByName(
        warehouse.facts_from_clean(clean).where(F.col("timestamp") >= start))
    assert _same(once, expected)
    wh.rebuild_from(clean, "2026-03-02 00:00:00")
    assert _same(once, wh.facts())


def test_fact_corrections(spark):
    cols = warehouse.FACT_COLUMNS
    base = ("a", "CONUS", "2026-03-02 00:00:00", 1.0, 2.0, 100.0, 10.0, None, 0.5, 1.0, False)
    stored = spark.createDataFrame([base], "aircraft_id string, region string, timestamp string, "
                                   "lat double, lon double, altitude double, speed double, "
                                   "climb_rate double, acceleration double, heading_change double, "
                                   "on_ground boolean").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    changed = stored.withColumn("lat", F.lit(1.0 + 1e-12)).withColumn("climb_rate", F.lit(5.0))
    rows = warehouse.fact_corrections(stored.select(*cols), changed.select(*cols)).collect()
    assert [r.changed for r in rows] == [["climb_rate"]]
    assert rows[0].stored_climb_rate is None and rows[0].new_climb_rate == 5.0
