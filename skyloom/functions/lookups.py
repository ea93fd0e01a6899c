"""Fixed lookup values: aircraft classes by type code, and region boxes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aircraft class of each ICAO type code (77 codes).  Matching is exact and
# case-sensitive; any other code, or none, is "unknown".
TYPE_CLASSES: dict[str, tuple[str, ...]] = {
    "fighter": ("F15", "F16", "F18", "F22", "F35"),
    "tanker": ("K35R", "KC10", "KC135", "KC46"),
    "transport": (
        "A319", "A320", "A332", "AN12", "AT72", "AT76", "B190", "B350", "B38M",
        "B736", "B737", "B738", "B742", "B748", "B762", "BE20", "BE9L", "C130",
        "C17", "C208", "C27J", "C30J", "C40", "C5", "C560", "C5M", "CN35", "D328",
        "DH8C", "E135", "FA7X", "FA8X", "GLF5", "IL76", "LJ35", "PC24", "V22",
    ),
    "isr": ("E2", "E3TF", "E737", "MQ9", "P8", "RC135", "U2"),
    "helicopter": (
        "A119", "A139", "A169", "AS32", "AS65", "B212", "B429", "EC35", "EC45",
        "H47", "H53S", "H60", "H64", "NH90", "W3",
    ),
    "trainer": ("CT4", "DA40", "F260", "G120", "HAWK", "P28A", "PC21", "T38", "TEX2"),
}

UNKNOWN_CLASS = "unknown"
CLASS_NAMES = tuple(TYPE_CLASSES) + (UNKNOWN_CLASS,)

# Region boxes as (name, lat_min, lat_max, lon_min, lon_max), bounds inclusive.
# The first box holding a position wins; a position in none is "other".
REGION_BOXES: tuple[tuple[str, float, float, float, float], ...] = (
    ("CONUS", 24, 50, -125, -66),
    ("Europe", 35, 71, -25, 40),
    ("Middle East", 12, 42, 34, 63),
    ("Indo-Pacific", -50, 55, 90, 180),
)
OTHER_REGION = "other"
REGION_NAMES = tuple(box[0] for box in REGION_BOXES) + (OTHER_REGION,)


def type_class_map(classes: dict[str, tuple[str, ...]] = TYPE_CLASSES) -> Column:
    """A literal map column from type code to class, evaluated inside codegen."""
    pairs = [(code, cls) for cls, codes in classes.items() for code in codes]
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(pairs)])


def class_of(type_code: Column, classes: dict[str, tuple[str, ...]] = TYPE_CLASSES) -> Column:
    """Class of a type code by exact lookup; unlisted or null codes give unknown."""
    return F.coalesce(F.try_element_at(type_class_map(classes), type_code), F.lit(UNKNOWN_CLASS))


def region_of(lat: Column, lon: Column, boxes=REGION_BOXES) -> Column:
    """First inclusive box holding (lat, lon), else other."""
    expr = None
    for name, lat_lo, lat_hi, lon_lo, lon_hi in boxes:
        cond = lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_REGION))
