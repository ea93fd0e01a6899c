"""Aircraft counts from daily sketches, against exact counts over the facts."""

from datetime import date, datetime, timedelta, timezone

from skyloom.operators import active_sketches

FIRST = date(2026, 3, 1)


def test_every_range_is_within_two_percent(spark):
    # Made-up facts: aircraft come back on several days and in both regions; days 2 and 5 have none.
    facts = [(f"a{i * 7 % 3000}", "Europe" if i % 3 else "CONUS", datetime(2026, 3, 1 + d, 12, tzinfo=timezone.utc))
             for d in (0, 1, 3, 4, 6) for i in range(d * 400, d * 400 + 1500)]
    facts += [("a1", "other", datetime(2026, 2, 1, tzinfo=timezone.utc)), ("a1", "other", datetime(2026, 3, 4, tzinfo=timezone.utc))]
    frame = spark.createDataFrame(facts, "aircraft_id string, region string, timestamp timestamp")
    sketches = active_sketches.daily_sketches(frame.unionByName(frame))
    got = {(r.from_day, r.to_day, r.region): r.n_aircraft_est
           for r in active_sketches.active_aircraft_by_range(sketches, "2026-03-01", "2026-03-07").collect()}
    exact = {}
    for a in range(7):
        for b in range(a, 7):
            lo, hi = FIRST + timedelta(a), FIRST + timedelta(b)
            for aircraft, region, when in facts:
                if lo <= when.date() <= hi:
                    for place in (region, None):
                        exact.setdefault((lo, hi, place), set()).add(aircraft)
    assert got.keys() == exact.keys()
    for key, aircraft in exact.items():
        assert abs(got[key] - len(aircraft)) <= 0.02 * len(aircraft), key
