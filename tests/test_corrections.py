"""Cases that span files, runs or batches; all reports are made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from skyloom.operators.warehouse import Warehouse
from skyloom.plans import queries, refresh
from skyloom.sources import snapshots
from tests.conftest import landing_frame

NOW = 1772496000000
NAME = "raw_aircraft_20260303T000000Z.json"


def body(*reports, now=NOW):
    return json.dumps({"ac": list(reports), "now": now})


def report(**fields):
    return {"hex": "ae0001", "lat": 40.0, "lon": -100.0, "alt_baro": 1000, "gs": 100.0, "seen": 1.0, **fields}


@pytest.mark.parametrize("text, reason", [
    (" " * 5000 + body(report()) + "\n", None),
    (body(report()) + " trailing", "bad_json"),
    (body(report()) + "," + body(report()), "bad_json"),
    ("[" + body(report()) + "]", "bad_json"),
    ('{"now": 1, "ac": [], "now": %d}' % NOW, None),
])
def test_a_snapshot_is_exactly_one_json_object(spark, text, reason):
    files = snapshots.classify_files(landing_frame(spark, [(NAME, "2026-03-03T00:00:10", text)])).collect()
    assert [f["reason"] for f in files] == [reason]
    assert files[0]["snapshot_ms"] == (None if reason else NOW)


def test_only_plain_numbers_are_numbers(spark, lake):
    from skyloom.plans import stages

    rows = [report(gs="NaN"), report(gs="12d"), report(seen="NaN"), report(gs="1.2e2"), report(alt_baro="n/a")]
    run = stages.run_validate(spark, landing_frame(spark, [(NAME, "2026-03-03T00:00:10", body(*rows))]), lake, NOW)
    found = {r["report_pos"]: r["reason"] for r in stages.rejected_of(spark, run).collect()}
    assert found == {0: "bad_speed", 1: "bad_speed", 2: "bad_timestamp", 4: "bad_altitude"}


def test_a_second_refresh_changes_nothing(spark, lake, tmp_path):
    files = landing_frame(spark, [(NAME, "2026-03-03T00:00:10", body(report(), report(hex="ae0002", seen=5)))])
    root = str(tmp_path / "warehouse")
    results = []
    for _ in range(2):
        refresh.refresh(spark, files, lake, root, NOW)
        results.append(sorted(map(tuple, Warehouse(spark, root).facts().collect()), key=str))
    assert len(results[0]) == 2 and results[0] == results[1]


def test_a_rebuild_clears_stored_days_without_snapshots(spark, lake, tmp_path):
    from skyloom.plans import stages

    def clean(day, name):
        files = landing_frame(spark, [(f"raw_aircraft_{name}.json", "2026-03-09T00:00:10", body(report(), now=NOW + day * 86400000))])
        folder = f"{lake}-{name}"
        stages.run_validate(spark, files, folder, NOW + 1e9)
        return stages.clean_of(spark, stages.run_transform(spark, folder))

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(clean(0, "first").unionByName(clean(2, "third")))
    warehouse.rebuild_from(clean(0, "again"), "2026-03-02")
    assert [str(r[0]) for r in warehouse.facts().select(F.to_date("timestamp")).collect()] == ["2026-03-02"]
