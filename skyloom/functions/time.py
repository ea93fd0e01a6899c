"""Time conversions between epoch milliseconds and UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant_from_ms(ms: Column) -> Column:
    """UTC instant of a (possibly fractional) epoch-ms value, truncated toward zero."""
    return F.timestamp_millis(ms.cast("long"))


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of an instant."""
    return F.unix_millis(ts)
