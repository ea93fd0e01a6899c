"""Attributes at the time of each fact, against a plain walk over each aircraft's rows."""

import random
from datetime import datetime, timedelta, timezone

from skyloom.operators import attribute_history
from skyloom.functions.lookups import TYPE_CLASSES

CODES = [codes[0] for codes in TYPE_CLASSES.values()] + [None, None, "NONE"]
CLASS = {code: cls for cls, codes in TYPE_CLASSES.items() for code in codes}
BEGIN = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _walk(clean, dims, facts):
    """Expected attributes by a loop over the changes of each aircraft."""
    out = []
    for aircraft, when in facts:
        reg, code = dims.get(aircraft, (None, None))
        start, end = None, None
        for _, ts, new_reg, new_code in sorted((r for r in clean if r[0] == aircraft), key=lambda r: r[1]):
            changed = (new_reg if new_reg is not None else reg, new_code if new_code is not None else code)
            if changed != (reg, code):
                if ts > when:
                    end = ts
                    break
                (reg, code), start = changed, ts
        out.append((aircraft, when, reg, code, CLASS.get(code, "unknown"), start, end))
    return sorted(out, key=str)


def test_every_fact_gets_the_values_in_force(spark):
    rng = random.Random(5)
    # Made-up aircraft; "shared" changes at almost every row, and rows lie up to days apart.
    clean = []
    for aircraft, n in (("ae01", 12), ("ae02", 3), ("shared", 60), ("ae04", 5)):
        for minutes in rng.sample(range(0, 6000), n):
            clean.append((aircraft, BEGIN + timedelta(minutes=minutes), rng.choice(["R1", "r1", "R1 ", "R2", None]), rng.choice(CODES)))
    dims = {"ae01": ("R1", "C17"), "ae02": (None, "H60"), "ae05": ("R9", None)}
    facts = [(r[0], r[1]) for r in clean] + [(a, BEGIN - timedelta(days=30)) for a in ("ae01", "ae02", "shared", "ae05", "ae06")]
    utc = lambda rows: sorted((tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in rows), key=str)

    periods = attribute_history.attribute_periods(
        spark.createDataFrame(clean, "acft_ID string, timestamp timestamp, registration string, type_code string"),
        spark.createDataFrame([(a, *v) for a, v in dims.items()], "aircraft_id string, registration string, type_code string"))
    got = attribute_history.attributes_at(spark.createDataFrame(facts, "aircraft_id string, timestamp timestamp"), periods)
    assert got.columns == ["aircraft_id", "timestamp", "registration", "type_code", "aircraft_type", "valid_from", "valid_to"]
    assert utc(got.collect()) == _walk(clean, dims, facts)

    rows = periods.collect()
    assert sum(r.valid_from is None for r in rows) == sum(r.valid_to is None for r in rows) == 5, "one first and one last period each"
