"""The replay archive: every landed file once, partitioned by landing date.

Archiving is an idempotent append: a file name already in the archive is not
written again, so replaying the same landing input adds nothing.  Only the
archive partitions of the dates present in the input are read to find names
already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyloom.sources.snapshots import distinct_files

ARCHIVE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
])


def archive_rows(landing: DataFrame) -> DataFrame:
    """One archive row per distinct file name, with its earliest landing time."""
    files = distinct_files(landing)
    return files.select(F.col("file_name").alias("source_file"),
                        F.col("body").alias("payload"),
                        F.col("landed_at").alias("ingested_at"),
                        F.to_date("landed_at").alias("ingest_date"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE).parquet(root)


def append_to_archive(spark: SparkSession, landing: DataFrame, root: str) -> int:
    """Append files not archived yet; returns how many were appended."""
    spark.createDataFrame([], ARCHIVE).write.mode("ignore").partitionBy("ingest_date").parquet(root)
    rows = archive_rows(landing)
    stored = read_archive(spark, root).select("source_file")
    new = rows.join(stored, "source_file", "left_anti")
    n = new.count()
    if n:
        (new.sortWithinPartitions("ingest_date").write.mode("append")
         .partitionBy("ingest_date").parquet(root))
    return n
