"""Intermediate tables on shared storage, and joins that choose by measured size.

An operator that uses a result more than once, or loops, writes it as Parquet
below the shared folder of ``skyloom.session.lake_root`` and reads it back.
That cuts the lineage, so a lost executor costs its running tasks only.  The
folders may be removed once the operator's result has been written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyloom.session import new_run_folder

#: A narrow table is broadcast only after it was counted to have no more rows than this.
BROADCAST_ROWS = 2_000_000


class Scratch:
    """A fresh folder for the intermediate tables of one run of an operator."""

    def __init__(self, spark: SparkSession, operator: str):
        self.spark = spark
        self.folder = new_run_folder(spark, f"llm-{operator}")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def join_by_size(df: DataFrame, table: DataFrame, columns: str | list[str], how: str = "inner") -> DataFrame:
    """Join wide rows ``df`` with a narrow stored ``table``.

    The table is broadcast when it was counted to be small, so the wide rows
    stay where they are; otherwise both sides are shuffled.
    """
    few = table.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(table) if few else table, columns, how)


def hashed_share(id_column: str, purpose: str = "") -> Column:
    """A number from 0 to below 1 for each id, fine enough to choose a few among trillions; it differs by purpose."""
    return F.shiftrightunsigned(F.xxhash64(id_column, F.lit(purpose)), 11) / F.lit(2.0**53)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by the integer columns ``keys``, one table each."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
        if rest is None or not len(rest):
            continue
        rest = rest.combine_chunks()
        changed = np.zeros(len(rest) - 1, dtype=bool)
        for key in keys:
            values = rest.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        start = 0
        for end in [*(np.flatnonzero(changed) + 1).tolist(), *([len(rest)] if batch is None else [])]:
            yield rest.slice(start, end - start)
            start = end
        rest = rest.slice(start)
