"""Physical tracks, flight profiles and anomaly scores on made-up reports."""

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from skyloom import schemas
from skyloom.operators import behaviour, physical_tracks
from tests.test_activity import BASE, _clean


def _validated(spark, rows):
    """Validated reports from (id, seconds after BASE, callsign, type, lat, lon)."""
    out = []
    for i, (acft, sec, callsign, type_code, lat, lon) in enumerate(rows):
        ms = (BASE + timedelta(seconds=sec) - datetime(1970, 1, 1)).total_seconds() * 1000
        record = {name: None for name in schemas.names(schemas.VALIDATED)}
        record.update(source_file=f"raw_aircraft_{i:04d}.json", snapshot_ms=ms, report_pos=0,
                      acft_ID=acft, callsign=callsign, type_code=type_code, lat=lat, lon=lon,
                      position_source="exact", on_ground=False, timestamp=ms, seen=0.0)
        out.append(tuple(record[n] for n in schemas.names(schemas.VALIDATED)))
    return spark.createDataFrame(out, schemas.VALIDATED)


def test_shared_address_splits_into_tracks(spark):
    rows = []
    for i in range(10):
        # Two aircraft share one address and callsign but fly 2000 nm apart.
        rows.append(("adfff8", i * 60, "RAVEN1", "C17", 40.0 + i * 0.05, -75.0))
        rows.append(("adfff8", i * 60 + 1, "RAVEN1", "C17", 50.0 + i * 0.05, 10.0))
        # A third announces another identity.
        rows.append(("adfff8", i * 60 + 2, "IRON2", "F16", 30.0, 30.0 + i * 0.1))
    rows.append(("ae0001", 0, "A1", "C17", 10.0, 10.0))
    rows.append(("ae0001", 7200, "A1", "C17", 10.1, 10.0))
    got = physical_tracks.separate_tracks(_validated(spark, rows)).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r.track_id, []).append(r)
    shared = [(r[0].type_code, len(r), {x.lon for x in r}) for r in by_id.values() if r[0].acft_ID == "adfff8"]
    assert sorted((kind, n) for kind, n, _ in shared) == [("C17", 10), ("C17", 10), ("F16", 10)]
    # The two that alternate are told apart by where they fly.
    assert sorted(max(lons) for kind, _, lons in shared if kind == "C17" and len(lons) == 1) == [-75.0, 10.0]
    assert sorted(r.track_no for r in got if r.acft_ID == "ae0001") == [1, 2]
    assert len(got) == len(rows)


def test_tracks_equal_brute_force_on_quiet_and_busy_days(spark, monkeypatch):
    """Made-up aircraft that share addresses and fly past midnight; only busy days are compared in pieces."""
    rng, rows = random.Random(5), []
    for k in range(6):
        lat, lon = rng.uniform(-60, 60), rng.choice([-179.9, 10.0, 179.8])
        for i in range(60):
            lat, lon = lat + rng.choice([0, 0.1, 0.3]), (lon + rng.choice([0, 0.2, 0.6]) + 180) % 360 - 180
            rows.append((f"ae000{k % 2}", 36_000 + i * 300 + rng.choice([0, 0, 7]), "A", "C17" if k < 4 else None, lat, lon))
    validated = _validated(spark, rows)
    reports = sorted({(acft, "" if kind is None else "=" + kind, sec, lat, lon) for acft, sec, _, kind, lat, lon in rows})
    start = {}
    for report in reports:
        acft, kind, sec, lat, lon = report
        near = []
        for other in start:
            if other[:2] == (acft, kind) and 0 < sec - other[2] <= 1800:
                a = math.sin(math.radians(lat - other[3]) / 2) ** 2 + math.cos(math.radians(lat)) * math.cos(math.radians(other[3])) * math.sin(math.radians(lon - other[4]) / 2) ** 2
                far = 2 * 3440.065 * math.asin(math.sqrt(a))
                if far / ((sec - other[2]) / 3600) <= 1200:
                    near.append((far, sec - other[2], other[3:], other))
        start[report] = start[min(near)[3]] if near else report

    def found():
        tracks = physical_tracks.physical_tracks(validated).select("acft_ID", "type_key", (F.unix_millis("timestamp") / 1000).alias("at"), "lat", "lon",
                                                                 (F.unix_millis("start.timestamp") / 1000).alias("began"), "start.lat", "start.lon").collect()
        base = (BASE - datetime(1970, 1, 1)).total_seconds()
        return {(r[0], r[1], r[2] - base, r[3], r[4]): (r[0], r[1], r[5] - base, r[6], r[7]) for r in tracks}

    with monkeypatch.context() as quiet:
        quiet.setattr(physical_tracks, "BUSY_REPORTS", len(rows))
        assert found() == start
    monkeypatch.setattr(physical_tracks, "BUSY_REPORTS", 100)
    assert found() == start and len(set(start.values())) == 6


def test_busy_days_are_shuffled_once_however_close_their_reports(spark, monkeypatch):
    """Made-up reports that are all within reach of each other: none is shuffled more often than its part and the next need it."""
    monkeypatch.setattr(physical_tracks, "BUSY_REPORTS", 100)
    rows = [("adfff8", i * 20, "A", "C17", 40.0 + i % 7 * 0.01, 10.0 + i % 11 * 0.01) for i in range(1500)]
    written = []
    kept = physical_tracks._dealt
    monkeypatch.setattr(physical_tracks, "_dealt", lambda *given: written.append(kept(*given)) or written[-1])
    found = physical_tracks.physical_tracks(_validated(spark, rows), details=False)
    assert found.count() == len(rows)
    assert found.select("start").distinct().count() == 1
    parts = {r._part: r["count"] for r in written[0].groupBy("_part").count().collect()}
    assert len(parts) >= 3 and sum(parts.values()) <= len(rows) + 90 * len(parts)


def test_profiles_and_anomalies(spark):
    rows = []
    for i in range(30):
        rows.append(("ae0001", i * 60, 10.0, 10.0, 0, True, 5.0, 0.0, "other", None))
        rows.append(("ae0002", i * 60, 20.0, 20.0, 25000, False, 450.0, 90.0, "other", None))
        rows.append(("ae0003", i * 60, 30.0, 30.0, 1500, False, 120.0, 1.0, "other", None))
        rows.append(("ae0004", i * 60, 40.0, 40.0, 20000, False, 400.0, 0.5, "other", None))
    rows.append(("ae0004", 30 * 60, 40.0, 40.0, 20000, False, 4000.0, 0.5, "other", None))
    clean = _clean(spark, rows)
    labels = {r.acft_ID: r.cluster for r in behaviour.segment_profiles(clean).collect()}
    assert labels == {"ae0001": "ground", "ae0002": "orbit", "ae0003": "low-level",
                      "ae0004": "transit"}
    scores = behaviour.anomaly_scores(clean)
    fast = scores.where(F.col("acft_ID") == "ae0004").orderBy(F.col("timestamp").desc()).first()
    assert fast.top_feature == "speed_mph" and fast.is_anomaly
    calm = scores.where((F.col("acft_ID") == "ae0004") & (F.col("timestamp") == F.lit(BASE)))
    assert not calm.first().is_anomaly
    assert scores.count() == clean.count()
