"""Snapshots whose own time can't be a date."""

from skyloom.plans import queries as q
from tests.conftest import landing_frame


def test_a_snapshot_time_beyond_all_dates_gives_null(spark, tmp_path):
    landing_frame(spark, [("aircraft_far.json", "2026-03-02T12:00:00", '{"now": 100000000000000000, "ac": []}'),
                          ("aircraft_near.json", "2026-03-02T12:00:00", '{"now": 1772452800000, "ac": []}')]
                  ).write.parquet(f"{tmp_path}/snapshot_files.parquet")
    rows = {r.file_name: r for r in q.file_landing_latency(spark, str(tmp_path)).collect()}
    assert rows["aircraft_far.json"].poll_ts is None and rows["aircraft_near.json"].latency_ms == 0
    assert q.data_quality_daily(spark, str(tmp_path)).collect() == []
