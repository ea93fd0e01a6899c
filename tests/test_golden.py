"""Three small snapshots with one report per rejection reason and known clean rows."""

import pytest
from pyspark.sql import functions as F

from skyloom.operators import reports
from skyloom.operators.warehouse import Warehouse
from skyloom.plans import stages
from tests.conftest import landing_frame

AS_OF = 1700000100000

# Made-up snapshots for the test; every value is invented.
SNAP1 = """{"now":1700000000000,"ac":[
{"hex":"ae0001","flight":"TEST01  ","r":"R-1","t":"C17","seen":0,"lat":38,"lon":-77,"alt_baro":10000,"gs":300,"track":350,"baro_rate":null,"geom_rate":64},
{"hex":"ae0002","t":"H60","seen":0,"lat":10,"rr_lat":36,"rr_lon":36,"alt_baro":"ground","gs":0,"track":0,"geom_rate":64},
{"hex":"ae0003","seen":2.5,"lastPosition":{"lat":25,"lon":55}},
{"hex":"~ae0004","seen":0,"lat":1,"lon":1},
{"hex":"ae0005","seen":0,"lat":91,"lon":1,"rr_lat":1,"rr_lon":1},
{"hex":"ae0006","seen":0},
{"hex":"ae0007","seen":0,"lat":1,"lon":1,"gs":-1},
{"hex":"ae0008","seen":0,"lat":1,"lon":1,"alt_baro":100.5},
{"hex":null,"seen":0,"lat":1,"lon":1}]}"""
SNAP2 = """{"now":1700000060900,"ac":[
{"hex":"ae0001","r":"R-1","t":"C17","seen":0,"lat":38.1,"lon":-77,"alt_baro":11000,"gs":330,"track":10},
{"hex":"ae0002","t":"H60","seen":30.5,"lat":36,"lon":41,"alt_baro":500,"gs":60,"track":180},
{"hex":"ae0003","seen":63.4,"lastPosition":{"lat":25,"lon":55}}]}"""
SNAP3 = """{"now":1700000061400,"ac":[
{"hex":"ae0001","r":"R-1","t":"C17","seen":0,"lat":38.1,"lon":-77,"alt_baro":11025,"gs":330,"track":5},
{"hex":"ae0009","seen":-3600,"lat":1,"lon":1},
{"hex":"ae000a","seen":1800000000,"lat":1,"lon":1},
{"hex":"ae000b","seen":0,"lat":1,"lon":181}]}"""

FILES = [
    ("raw_aircraft_20231114T221320Z.json", "2023-11-14T22:13:21", SNAP1),
    ("raw_aircraft_20231114T221420Z.json", "2023-11-14T22:14:22", SNAP2),
    ("raw_aircraft_20231114T221421Z.json", "2023-11-14T22:14:23", SNAP3),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("golden") / "lake")
    run = stages.run_validate(spark, landing_frame(spark, FILES), lake, AS_OF)
    clean = stages.clean_of(spark, stages.run_transform(spark, lake))
    return run, clean, lake


def test_each_rejection_reason_once(spark, golden):
    run, _, _ = golden
    rejected = {(r.acft_ID, r.reason) for r in stages.rejected_of(spark, run).collect()}
    assert rejected == {
        (None, "null_id"), ("ae0006", "no_position"), ("ae0005", "bad_lat"),
        ("ae000b", "bad_lon"), ("ae0008", "bad_altitude"), ("ae0007", "bad_speed"),
        ("ae000a", "bad_timestamp"), ("ae0009", "future_timestamp"), ("~ae0004", "bad_id"),
    }
    assert stages.validated_of(spark, run).count() == 7


def test_reported_fields(spark, golden):
    run, _, _ = golden
    rows = {(r.acft_ID, r.snapshot_ms): r for r in stages.validated_of(spark, run).collect()}
    first = rows[("ae0001", 1700000000000.0)]
    assert first.callsign == "TEST01"
    assert first.climb_rate is None
    assert rows[("ae0002", 1700000000000.0)].climb_rate == 64.0
    assert rows[("ae0002", 1700000000000.0)].position_source == "rounded"


EXPECTED_CLEAN = [
    # id, epoch ms, source, ground, alt, dt, climb, accel, turn, mph, class, region
    ("ae0001", 1700000000000, "exact", False, 10000, None, None, None, None, 345.234, "transport", "CONUS"),
    ("ae0001", 1700000060900, "exact", False, 11000, 60, 1000.0, 0.5, 20.0, 379.7574, "transport", "CONUS"),
    ("ae0001", 1700000061400, "exact", False, 11025, 0, None, None, -5.0, 379.7574, "transport", "CONUS"),
    ("ae0002", 1700000000000, "rounded", True, 0, None, None, None, None, 0.0, "helicopter", "Europe"),
    ("ae0002", 1700000030400, "exact", False, 500, 30, 1000.0, 2.0, -180.0, 69.0468, "helicopter", "Middle East"),
    ("ae0003", 1699999997500, "stale", False, None, None, None, None, None, None, "unknown", "Middle East"),
]


def test_clean_rows(golden):
    _, clean, _ = golden
    got = (clean.select("acft_ID", F.unix_millis("timestamp").alias("ms"), "position_source",
                        "on_ground", "alt_baro", "time_delta_s", "computed_climb_rate_fpm",
                        "acceleration_kts_per_s", "heading_change_deg", "speed_mph",
                        "aircraft_type", "region")
           .orderBy("acft_ID", "ms").collect())
    assert len(got) == len(EXPECTED_CLEAN)
    for row, want in zip(got, EXPECTED_CLEAN):
        for value, expected in zip(row, want):
            if isinstance(expected, float):
                assert value == pytest.approx(expected, abs=1e-6)
            else:
                assert value == expected


def test_star_schema_reports(spark, golden, tmp_path):
    _, clean, _ = golden
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load(clean)
    by_type = {r.aircraft_type: r.n for r in reports.aircraft_count_by_type(wh.dim_aircraft()).collect()}
    assert by_type == {"transport": 1, "helicopter": 1, "unknown": 1}
    alt = {r.region: r.avg_altitude for r in reports.avg_altitude_by_region(wh.facts()).collect()}
    assert alt["CONUS"] == pytest.approx(10675.0)
    assert alt["Europe"] == pytest.approx(0.0)
    assert alt["Middle East"] == pytest.approx(500.0)
    speed = {r.aircraft_type: r for r in reports.speed_stats_by_type(wh.facts(), wh.dim_aircraft()).collect()}
    assert speed["transport"].min_speed == pytest.approx(345.234)
    assert speed["transport"].max_speed == pytest.approx(379.7574)
    assert speed["transport"].avg_speed == pytest.approx(368.2496)
    assert speed["helicopter"].avg_speed == pytest.approx(34.5234)
    assert speed["unknown"].avg_speed is None
