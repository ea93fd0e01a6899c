"""Per-report field extraction from the raw report variant.

Each function adds typed columns read from the ``report`` variant column of
:func:`skyloom.sources.snapshots.explode_reports`.  A missing key reads as
null.  Numeric text counts as its number; text that is not a number reads as
null, and validation tells an uncastable value apart from a missing one with
the ``_has_*`` presence flags added here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.text import strip_unicode

REPORT = "report"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def field(name: str, dtype: str, report: str = REPORT) -> Column:
    """The value of key ``name`` cast to ``dtype``; null when absent, null or uncastable.

    Text counts as a number only in plain or exponent form; ``NaN`` does not.
    """
    if dtype == "double":
        return number(field(name, "string", report))
    return F.try_variant_get(F.col(report), f"$.{name}", dtype)


def number(text: Column) -> Column:
    """The number that a field's text gives, else null."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def raw(name: str, report: str = REPORT) -> Column:
    """The value of key ``name`` as a variant; SQL null only when the key is absent."""
    return F.try_variant_get(F.col(report), f"$.{name}", "variant")


def has_key(name: str, report: str = REPORT) -> Column:
    """True when the key exists, even with a JSON null value."""
    return raw(name, report).isNotNull()


def event_time(snapshot_ms: Column, seen: Column | None = None) -> Column:
    """Event time in epoch ms: the snapshot's ``now`` minus ``seen`` seconds."""
    return snapshot_ms - (field("seen", "double") if seen is None else seen) * F.lit(1000.0)


def reported_climb_rate(report: str = REPORT) -> Column:
    """``baro_rate`` whenever that key exists (even null), otherwise ``geom_rate``."""
    return (F.when(has_key("baro_rate", report), field("baro_rate", "double", report))
            .otherwise(field("geom_rate", "double", report)))


def _text(name: str) -> Column:
    """A field of the raw report as text; null when absent or null."""
    return field(name, "string")


def identity_columns(text: Callable[[str], Column] = _text) -> list[Column]:
    """Identity fields; the callsign loses leading and trailing white space."""
    return [
        text("hex").alias("acft_ID"),
        strip_unicode(text("flight")).alias("callsign"),
        text("r").alias("registration"),
        text("t").alias("type_code"),
        text("desc").alias("desc"),
        text("ownOp").alias("owner"),
        text("category").alias("category"),
    ]


def _altitude_parts(text: Callable[[str], Column] = _text) -> tuple[Column, Column, Column]:
    """(on_ground, whole altitude or null, present-but-not-whole flag)."""
    shown = text("alt_baro")
    value = number(shown)
    on_ground = F.coalesce(shown == F.lit("ground"), F.lit(False))
    whole = (value.isNotNull() & ~F.isnan(value)
             & (value == F.floor(value)) & (F.abs(value) < F.lit(9.2e18)))
    altitude = F.when(on_ground, F.lit(0).cast("long")).when(whole, value.cast("long"))
    bad = shown.isNotNull() & ~on_ground & ~whole
    return on_ground, altitude, bad


def ground_altitude() -> list[Column]:
    """``altitude`` (0 for the exact marker ``ground``) and ``on_ground``."""
    on_ground, altitude, _ = _altitude_parts()
    return [altitude.alias("altitude"), on_ground.alias("on_ground")]


def resolve_position(text: Callable[[str], Column] = _text) -> list[Column]:
    """``lat``, ``lon`` and ``position_source`` from one source, never mixed.

    Exact ``lat``/``lon`` when both are non-null, else ``rr_lat``/``rr_lon``
    when both are non-null, else a non-null ``lastPosition``.
    """
    exact = text("lat").isNotNull() & text("lon").isNotNull()
    rounded = text("rr_lat").isNotNull() & text("rr_lon").isNotNull()
    stale = text("lastPosition").isNotNull()
    source = (F.when(exact, F.lit("exact"))
              .when(rounded, F.lit("rounded"))
              .when(stale, F.lit("stale")))

    def pick(axis: str) -> Column:
        return number(F.when(exact, text(axis)).when(rounded, text(f"rr_{axis}")).when(stale, text(f"lastPosition.{axis}")))

    return [pick("lat").alias("lat"), pick("lon").alias("lon"), source.alias("position_source")]


#: Fields that validation reads as text, all in one pass over a report.
TEXTS = ("hex", "flight", "r", "t", "desc", "ownOp", "category", "lat", "lon", "rr_lat", "rr_lon", "lastPosition", "alt_baro",
         "alt_geom", "gs", "track", "baro_rate", "geom_rate", "seen", "seen_pos", "squawk", "emergency")


def flatten_reports(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All report fields typed, plus presence flags used by validation.

    Keeps the lineage columns ``source_file``, ``snapshot_ms``, ``report_pos``
    (and ``landed_at`` when present) and any ``keep`` columns.  Helper columns
    start with ``_``.
    """
    lineage = [c for c in ("source_file", "landed_at", "snapshot_ms", "report_pos", *keep)
               if c in reports.columns]
    kinds = ", ".join(f"{name}: string" for name in TEXTS)
    read = reports.select(
        *lineage, F.try_variant_get(REPORT, "$", f"struct<{kinds}>").alias("_texts"), has_key("baro_rate").alias("_has_baro_rate"),
        *[_text(f"lastPosition.{axis}").alias(f"_lastPosition.{axis}") for axis in ("lat", "lon")],
    ).select("*", *[F.col(f"_texts.{name}").alias(f"_{name}") for name in TEXTS])
    text = lambda name: F.col(f"`_{name}`")
    on_ground, altitude, alt_bad = _altitude_parts(text)
    return read.select(
        *lineage,
        *identity_columns(text),
        *resolve_position(text),
        altitude.alias("alt_baro"),
        on_ground.alias("on_ground"),
        number(text("alt_geom")).alias("geom_alt"),
        number(text("gs")).alias("gs"),
        number(text("track")).alias("heading"),
        number(F.when(F.col("_has_baro_rate"), text("baro_rate")).otherwise(text("geom_rate"))).alias("climb_rate"),
        event_time(F.col("snapshot_ms"), number(text("seen"))).alias("timestamp"),
        number(text("seen")).alias("seen"),
        number(text("seen_pos")).alias("seen_pos"),
        text("squawk").alias("squawk"),
        text("emergency").alias("emergency"),
        alt_bad.alias("_alt_bad"),
        text("gs").isNotNull().alias("_has_gs"),
    )
