"""Frequent routes, against counts over all subsequences of small flights."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

from skyloom.operators import routes


def _brute_force(flights, least):
    counts = Counter()
    for regions in flights:
        flown = {tuple(regions[i] for i in picked) for n in range(2, len(regions) + 1) for picked in combinations(range(len(regions)), n)}
        counts.update(r for r in flown if all(a != b for a, b in zip(r, r[1:])))
    return {" > ".join(r): (len(r), n) for r, n in counts.items() if n >= least}


def test_counts_equal_those_of_all_subsequences(spark):
    rng = random.Random(3)
    flights = []
    for _ in range(150):
        regions = [rng.choice("ABCD")]
        for _ in range(rng.randrange(0, 7)):
            regions.append(rng.choice([p for p in "ABCDE" if p != regions[-1]]))
        flights.append(regions)
    moving = [f for f in flights if len(set(f)) > 1]
    frame = spark.createDataFrame([(f,) for f in flights], "regions array<string>")
    got = {r.route: (r.n_regions, r.n_tracks) for r in routes.frequent_routes(frame, 2, 0.05).collect()}
    assert got == _brute_force(moving, 0.05 * len(moving))
    assert max(n for n, _ in got.values()) >= 4


def test_no_flight_between_regions(spark):
    frame = spark.createDataFrame([(["A"],), ([],)], "regions array<string>")
    assert routes.frequent_routes(frame).collect() == []


def test_visited_regions_follow_time_across_hours(spark):
    begin = datetime(2026, 3, 2, tzinfo=timezone.utc)
    places = {"CONUS": (38.0, -77.0), "Europe": (50.0, 8.0), "other": (0.0, 0.0)}
    visits = ["CONUS", "CONUS", "other", "other", "other", "Europe", "Europe", "other", "CONUS"]
    rows = [("t", begin + timedelta(minutes=25 * i), *places[p]) for i, p in enumerate(visits)]
    rows.append(("t", rows[4][1], *places["Europe"]))  # at the same time, but at a greater latitude
    tracked = spark.createDataFrame(rows[::-1], "track string, timestamp timestamp, lat double, lon double")
    assert [r.regions for r in routes.visited_regions(tracked, ["track"]).collect()] == [["CONUS", "other", "Europe", "other", "CONUS"]]
