"""Streaming jobs land files in several micro-batches, stop, restart, and match batch results."""

import os

import pytest
from pyspark.sql import functions as F

from skyloom import schemas
from skyloom.operators import tracks
from skyloom.operators.enrich import assign_region
from skyloom.operators.track_store import TrackStore
from skyloom.plans import duckdb_sql as sql, queries as q
from skyloom.plans import stages
from tests.compare import data_dir

AS_OF = q.AS_OF_MS


def _land(spark, landing_root, rows, parts, prefix):
    """Write landing rows (in landed_at order) as several arrivals below ``landing_root``."""
    size = max(1, len(rows) // parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schemas.LANDING).coalesce(1).write.parquet(
            os.path.join(landing_root, f"{prefix}-{i:03d}"))
    return len(chunks)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landed(spark):
    """The sf0.01 landing table's rows in landed_at order, split in two halves."""
    table = q.landing(spark, data_dir("sf0.01"))
    rows = table.orderBy("landed_at").collect()
    half = len(rows) // 2
    return table, rows[:half], rows[half:]


def test_a_late_report_rewrites_its_own_day_and_that_of_its_successor(spark, tmp_path):
    day_ms = 86_400_000

    def reports(*seen):
        rows = [{"acft_ID": acft, "timestamp": float(AS_OF - (10 - day) * day_ms), "alt_baro": 100 * day, "gs": 200.0, "snapshot_ms": float(AS_OF),
                 "source_file": "aircraft_1.json", "report_pos": day} for acft, day in seen]
        return tracks.normalize_timestamp(spark.createDataFrame([tuple(r.get(f.name) for f in schemas.VALIDATED) for r in rows], schemas.VALIDATED))

    def files():
        folder = tmp_path / "tracks" / "clean"
        return {d.name: sorted(f.name for f in d.glob("*.parquet")) for d in folder.glob("event_day=*")}

    store = TrackStore(spark, str(tmp_path / "tracks"))
    first = [("a00001", 0), ("a00001", 1), ("a00001", 5), ("b00001", 3), ("b00001", 6)]
    store.rebuild_days(reports(*first), store.affected_days(reports(*first)))
    before = files()
    assert len(before) == 5
    late = reports(("a00001", 2))
    days = store.affected_days(late)
    store.rebuild_days(reports(*first, ("a00001", 2)), days)
    after = files()
    assert {name for name in after if after[name] != before.get(name)} == {f"event_day={day}" for day in days} and len(days) == 2
    gaps = {(r.acft_ID, r.alt_baro): r.time_delta_s for r in store.clean().collect()}
    day = 86_400.0
    assert gaps == {("a00001", 0): None, ("a00001", 100): day, ("a00001", 200): day, ("a00001", 500): 3 * day,
                    ("b00001", 300): None, ("b00001", 600): 3 * day}
    assert store.affected_days(reports()) == []


def test_incremental_append_keeps_stored_rows(spark, tmp_path):
    folder = data_dir("sf0.01")
    lake, run = q._validated_run(spark, folder)
    valid = stages.validated_with_landing(spark, run)
    store = TrackStore(spark, str(tmp_path / "tracks"))
    days = sorted(r[0] for r in valid.select(F.to_date("landed_at")).distinct().collect())
    first = valid.where(F.to_date("landed_at") == F.lit(days[0])).drop("landed_at")
    store.append(tracks.normalize_timestamp(first))
    snapshot = spark.createDataFrame(store.clean().collect(), schemas.CLEAN)
    for day in days[1:]:
        part = valid.where(F.to_date("landed_at") == F.lit(day)).drop("landed_at")
        store.append(tracks.normalize_timestamp(part))
    final = store.clean()
    assert snapshot.exceptAll(final).count() == 0, "stored rows never change"
    assert final.select("acft_ID", "timestamp").distinct().count() == final.count()
    batch = stages.clean_of(spark, stages.run_transform(spark, lake))
    assert _same(final.select("acft_ID", "timestamp"), batch.select("acft_ID", "timestamp"))
    before = final.count()
    store.append(tracks.normalize_timestamp(first))
    assert store.clean().count() == before, "rerunning a batch adds nothing"


def _located(spark, folder):
    """All valid reports of a folder with event instants and regions."""
    return assign_region(tracks.normalize_timestamp(q.validate_snapshots(spark, folder)))
