"""Daily refreshes on one warehouse, against full refreshes of everything landed so far."""

import json
from datetime import date

import pytest

from skyloom.operators.warehouse import Warehouse
from skyloom.plans import refresh, schedule
from tests.conftest import landing_frame

DAY_MS = 86_400_000
MONDAY = 1_772_409_600_000  # 2026-03-02T00:00:00Z


def _snapshot(now_ms, *reports):
    """A made-up snapshot of (address, age in seconds, altitude) reports."""
    return json.dumps({"now": now_ms, "ac": [
        {"hex": hex_, "t": "C17", "seen": age, "lat": 38, "lon": -77, "alt_baro": alt, "gs": 300, "track": 10}
        for hex_, age, alt in reports]})


NOON = MONDAY + DAY_MS // 2
FILES = [
    # Monday: one report of Tuesday 02:00, which Monday's clock rejects, and one of Thursday.
    ("aircraft_1.json", "2026-03-02T12:00:01", _snapshot(NOON, ("ae0001", 0, 1000), ("ae0002", -50_400, 500), ("ae0003", -3 * 86_400, 700))),
    ("aircraft_2.json", "2026-03-02T12:10:01", _snapshot(NOON + 600_000, ("ae0001", 0, 2000))),
    ("aircraft_broken.json", "2026-03-02T13:00:00", "{"),
    # Tuesday: a late file between Monday's two, a better duplicate, and a copy of an earlier file.
    ("aircraft_0.json", "2026-03-03T01:00:00", _snapshot(NOON - 1000, ("ae0001", -1, 9000), ("ae0001", -300, 1700))),
    ("aircraft_1.json", "2026-03-03T02:00:00", _snapshot(NOON, ("ae0001", 0, 1000), ("ae0002", -50_400, 500), ("ae0003", -3 * 86_400, 700))),
    ("aircraft_3.json", "2026-03-03T03:00:00", _snapshot(MONDAY + DAY_MS + 10_800_000, ("ae0001", 0, 3000), ("ae0002", 0, 600))),
    # Nothing lands on Wednesday.
    ("aircraft_4.json", "2026-03-05T13:00:00", _snapshot(NOON + 3 * DAY_MS + 60_000, ("ae0003", 0, 800))),
]
DAYS = [date(2026, 3, 2), date(2026, 3, 3), date(2026, 3, 5)]


def _facts(warehouse):
    return sorted(map(tuple, warehouse.facts().collect()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def scheduled(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("scheduled")
    landing = landing_frame(spark, FILES)
    results = schedule.refresh_landed_days(spark, landing, str(root / "lake"), str(root / "warehouse"))
    return root, landing, results


def test_equals_full_refreshes_of_all_files_so_far(spark, scheduled, tmp_path):
    root, landing, results = scheduled
    assert len(results) == len(DAYS) == len(schedule.landing_days(landing))
    for day in DAYS:
        landed = landing.where(f"landed_at < timestamp'{day}' + interval 1 day")
        refresh.refresh(spark, landed, str(tmp_path / f"lake-{day}"), str(tmp_path / "warehouse"), schedule.clock_ms(day))
    facts = _facts(Warehouse(spark, str(root / "warehouse")))
    assert facts == _facts(Warehouse(spark, str(tmp_path / "warehouse")))
    # Stored values win: Monday's row keeps altitude 1000 although a better duplicate came on Tuesday.
    altitudes = [r[5] for r in facts if r[0] == "ae0001"]
    assert altitudes == [1000.0, 1700.0, 2000.0, 3000.0]
    # Reports from the future are loaded once their time has come.
    assert [r[5] for r in facts if r[0] == "ae0002"] == [500.0, 600.0]
    assert [r[5] for r in facts if r[0] == "ae0003"] == [700.0, 800.0]


def test_each_file_is_read_once_and_runs_are_logged(spark, scheduled):
    root, _, _ = scheduled
    log = {(r.day, r.stage): r for r in schedule.refresh_log(spark, str(root / "lake")).collect()}
    assert [log[d, "validate"].files_loaded for d in DAYS] == [2, 2, 1]
    assert [log[d, "validate"].files_failed for d in DAYS] == [1, 0, 0]
    assert [log[d, "load"].rows_written for d in DAYS] == [2, 4, 2]


def test_repeating_the_last_run_changes_nothing(spark, scheduled):
    root, landing, _ = scheduled
    lake, warehouse = str(root / "lake"), Warehouse(spark, str(root / "warehouse"))
    before = _facts(warehouse)
    schedule.refresh_day(spark, landing, lake, warehouse.root, DAYS[-1])
    assert _facts(warehouse) == before
    assert schedule.refresh_landed_days(spark, landing, lake, warehouse.root) == []
    with pytest.raises(ValueError):
        schedule.refresh_day(spark, landing, lake, warehouse.root, DAYS[0])
