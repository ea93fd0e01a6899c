"""Track analytics on small made-up tracks, checked against direct computations."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyloom import schemas
from skyloom.operators import activity

BASE = datetime(2026, 3, 3, 12, 0, 0)


def _clean(spark, rows):
    """Clean rows from (id, seconds after BASE, lat, lon, alt, on_ground, speed, heading_change, region, callsign)."""
    full = []
    for acft, sec, lat, lon, alt, ground, mph, turn, region, callsign in rows:
        full.append({
            "acft_ID": acft, "callsign": callsign, "registration": None, "type_code": "C17",
            "desc": None, "owner": None, "category": None, "lat": lat, "lon": lon,
            "position_source": "exact", "alt_baro": alt, "on_ground": ground, "geom_alt": None,
            "gs": None if mph is None else mph / 1.15078, "heading": None, "climb_rate": None,
            "timestamp": BASE + timedelta(seconds=sec), "seen": 0.0, "seen_pos": None,
            "squawk": None, "emergency": None, "time_delta_s": None,
            "computed_climb_rate_fpm": None, "acceleration_kts_per_s": None,
            "heading_change_deg": turn, "speed_mph": mph, "aircraft_type": "transport",
            "region": region})
    return spark.createDataFrame([tuple(r[c] for c in schemas.names(schemas.CLEAN)) for r in full],
                                 schemas.CLEAN)


def _haversine(lat1, lon1, lat2, lon2, r=3440.065):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def test_formation_pairs_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        acft = f"a{rng.randrange(40):05x}"
        lat = rng.choice([51.0, 51.02, -33.9, 89.99, 0.0]) + rng.uniform(-0.05, 0.05)
        lon = rng.choice([179.99, -179.99, 0.0, 10.0]) + rng.uniform(-0.05, 0.05)
        rows.append((acft, rng.randrange(0, 180), lat, lon, rng.randrange(9000, 11500, 50),
                     rng.random() < 0.05, 300.0, None, "other", None))
    got = {(r.acft_a, r.acft_b, r.minute): r.min_distance_nm
           for r in activity.formation_pairs(_clean(spark, rows)).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[5] or b[5] or not a[0] < b[0]:
                continue
            ma, mb = a[1] // 60, b[1] // 60
            if ma != mb or abs(a[4] - b[4]) > 1000:
                continue
            d = _haversine(a[2], a[3], b[2], b[3])
            if d <= 5.0:
                key = (a[0], b[0], BASE + timedelta(minutes=ma))
                want[key] = min(d, want.get(key, math.inf))
    assert len(want) > 10
    assert set(got) == set(want)
    for key, d in want.items():
        assert got[key] == pytest.approx(d, abs=1e-6)


def test_segments_loiters_and_events(spark):
    rows = [
        ("ae0001", 0, 10.0, 10.0, 0, True, 0.0, None, "other", "A1"),
        ("ae0001", 600, 10.1, 10.0, 1000, False, 200.0, 350.0, "other", "A1"),
        ("ae0001", 1200, 10.2, 10.0, 2000, False, 250.0, 300.0, "other", "B2"),
        ("ae0001", 1800, 10.3, 10.0, 1500, False, 250.0, -200.0, "Europe", ""),
        ("ae0001", 1800 + 1801, 10.3, 10.0, 0, True, 0.0, 170.0, "Europe", "B2"),
        ("ae0001", 1800 + 1801 + 60, 10.3, 10.0, 0, True, 0.0, 900.0, "Europe", "C3"),
    ]
    clean = _clean(spark, rows)
    segs = {r.segment_no: r for r in activity.flight_segments(clean).collect()}
    assert set(segs) == {1, 2}
    assert segs[1].n_obs == 4 and segs[1].max_alt == 2000 and segs[1].n_regions == 2
    loiters = {r.segment_no: r.total_turn for r in activity.loiter_segments(clean).collect()}
    assert loiters == {1: 850.0, 2: 900.0}
    events = [(r.event, r.timestamp) for r in
              activity.takeoff_landing_events(clean).orderBy("timestamp").collect()]
    assert [e for e, _ in events] == ["takeoff", "landing"]
    changes = [(r.old_callsign, r.new_callsign) for r in
               activity.callsign_changes(clean).orderBy("timestamp").collect()]
    assert changes == [("A1", "B2"), ("B2", "C3")]
    gaps = activity.coverage_gaps(clean).collect()
    assert gaps == []
    moves = {(r.from_region, r.to_region): r.n for r in activity.region_transitions(clean).collect()}
    assert moves == {("other", "Europe"): 1}


def test_feature_table_speed_variability(spark):
    speeds = [100.0, None, 130.0, 90.0, 200.0, 210.0, None, None, None, None, 50.0]
    rows = [("ae0002", i * 60, 1.0, 1.0, 1000 + 10 * i, False, s, None, "other", None)
            for i, s in enumerate(speeds)]
    got = [r.speed_variability for r in
           activity.ml_feature_table(_clean(spark, rows)).orderBy("timestamp").collect()]
    for i, value in enumerate(got):
        window = [s for s in speeds[max(0, i - 4):i + 1] if s is not None]
        if len(window) < 2:
            assert value is None
        else:
            assert value == pytest.approx(float(np.std(window, ddof=1)))


def test_percentiles_and_rankings(spark):
    rng = random.Random(5)
    rows = [(f"b{i % 13:05x}", i * 30, 1.0, 1.0, 1000, False, rng.choice([None, rng.uniform(0, 600)]),
             None, "other", None) for i in range(300)]
    clean = _clean(spark, rows)
    got = activity.speed_percentiles_by_type(clean).first()
    values = [r[6] for r in rows if r[6] is not None]
    assert got.n == len(values)
    assert got.p50 == pytest.approx(float(np.percentile(values, 50)))
    assert got.p99 == pytest.approx(float(np.percentile(values, 99)))
    top = activity.top_fastest_aircraft(clean).orderBy("rank").collect()
    best = sorted({a: max(r[6] for r in rows if r[0] == a and r[6] is not None)
                   for a in {r[0] for r in rows}}.items(), key=lambda t: (-t[1], t[0]))[:10]
    assert [(r.acft_ID, r.rank) for r in top] == [(a, i + 1) for i, (a, _) in enumerate(best)]
    busiest = activity.busiest_aircraft(clean).orderBy("rank").collect()
    assert busiest[0].n_obs == 24


def test_sample_is_a_subset_without_repeats(spark):
    rows = [(f"c{i % 50:05x}", i, 1.0, 1.0, 1000, False, 100.0, None, "other", None)
            for i in range(20000)]
    clean = _clean(spark, rows)
    sample = activity.sample_observations(clean)
    n = sample.count()
    assert abs(n - 200) <= 5 * math.sqrt(20000 * 0.01 * 0.99)
    assert sample.select("acft_ID", "timestamp").distinct().count() == n
    assert sample.exceptAll(clean).count() == 0
