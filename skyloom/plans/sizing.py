"""Runtime sizing decisions made before a plan is built.

A side is broadcast only after counting it against a bound; above the bound
the ordinary shuffle join is kept, so nothing unbounded is copied to every
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
