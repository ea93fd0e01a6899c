"""Classes predicted from flying, and that no aircraft's own class plays a part."""

import pytest
from pyspark.sql import functions as F

from skyloom.operators import aircraft_class
from skyloom.plans import queries as q
from tests.compare import data_dir

TRACKS = "acft_ID string, gs double, alt_baro long, on_ground boolean"
AIRCRAFT = "aircraft_id string, aircraft_type string"


def _predict(spark, tracks, types):
    clean = spark.createDataFrame(tracks, TRACKS)
    dims = spark.createDataFrame(list(types.items()), AIRCRAFT)
    rows = aircraft_class.predict_classes(clean, dims).collect()
    assert len({r.acft_ID for r in rows}) == len(rows) == len({t[0] for t in tracks})
    return {r.acft_ID: r for r in rows}


# Made-up aircraft: four slow and low, three fast and high.
TRACKS_OF_TWO_KINDS = [(f"slow{i}", 80.0 + 5 * i + j, 1500 + 100 * i, False) for i in range(4) for j in range(3)] + [
    (f"fast{i}", 420.0 + 5 * i + j, 33000 + 500 * i, False) for i in range(3) for j in range(3)] + [
    ("silent", None, None, True), ("odd", 1e300, -500, None)]
TYPES = {f"slow{i}": "helicopter" for i in range(3)} | {f"fast{i}": "transport" for i in range(2)} | {
    "slow3": "unknown", "fast2": "unknown", "silent": "unknown"}


def test_unknown_aircraft_follow_those_that_fly_alike(spark):
    got = _predict(spark, TRACKS_OF_TWO_KINDS, TYPES)
    assert got["slow3"].predicted_type == "helicopter" and got["fast2"].predicted_type == "transport"
    assert got["slow3"].confidence > 0.9
    assert got["silent"].predicted_type == "helicopter", "the commonest class"
    assert got["odd"].known_type is None and got["odd"].predicted_type is not None
    assert all(0 <= r.confidence <= 1 for r in got.values())


def test_own_class_has_no_influence(spark):
    for other in ("transport", "unknown"):
        changed = _predict(spark, TRACKS_OF_TWO_KINDS, TYPES | {"slow0": other})["slow0"]
        asked = _predict(spark, TRACKS_OF_TWO_KINDS, TYPES)["slow0"]
        assert changed.predicted_type == asked.predicted_type == "helicopter"
        assert changed.confidence == pytest.approx(asked.confidence, rel=1e-6)


def test_few_or_no_known_classes(spark):
    tracks = [("a", 100.0, 1000, False), ("b", 100.0, 1000, False)]
    assert {r.predicted_type for r in _predict(spark, tracks, {"a": "unknown"}).values()} == {None}
    one = _predict(spark, tracks, {"a": "isr"})
    assert one["a"].predicted_type == one["b"].predicted_type == "isr"
    assert one["a"].confidence == 0 and one["b"].confidence == 1
    two = _predict(spark, tracks, {"a": "isr", "b": "tanker"})
    assert two["a"].predicted_type == "tanker" and two["b"].predicted_type == "isr"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_better_than_the_commonest_class(spark, scale):
    known = q.predict_aircraft_class(spark, data_dir(scale)).where(F.col("known_type") != "unknown").collect()
    share = max(sum(r.known_type == k for r in known) for k in aircraft_class.KNOWN_CLASSES) / len(known)
    right = sum(r.known_type == r.predicted_type for r in known) / len(known)
    assert right >= share + 0.2
