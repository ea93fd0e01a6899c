"""From raw documents to packed token sequences, in five stages.

Each stage takes the documents that the stage before has kept, stored as
Parquet, and all but the last return the same columns:

1. ``language`` drops documents whose language cannot be told;
2. ``toxicity`` drops toxic documents;
3. ``near_duplicates`` keeps one document of each group of near copies;
4. ``decontamination`` drops documents that contain a benchmark item;
5. ``packing`` lays the tokens of the rest out in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyloom.llm import language, near_duplicates as near, toxicity
from skyloom.llm.decontamination import contained_items
from skyloom.llm.packing import pack
from skyloom.llm.queries import table
from skyloom.llm.storage import Scratch, join_by_size


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which tells rows apart that share an id or have none."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and set ``lang`` to the predicted language."""
    trees = language.learn(docs)
    found = language.identify(docs, trees).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model learned from ``labels`` calls toxic."""
    model = toxicity.learn(docs, table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one of rows that repeat an id and its text."""
    scratch = Scratch(spark, "unique-documents")
    keyed = _keyed(docs)
    groups = scratch.keep(near.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), percent=80), "groups")
    copies = scratch.keep(groups.where("NOT kept").select(F.col("doc_id").alias("_key")).distinct(), "copies")
    repeated = scratch.keep(groups.where("kept").groupBy(F.col("doc_id").alias("_key")).count().where("count > 1").select("_key"), "repeated")
    single = join_by_size(join_by_size(keyed, copies, "_key", "left_anti"), repeated, "_key", "left_anti")
    return single.unionByName(join_by_size(keyed, repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least four fifths of a benchmark item; one of under five words may stand in any text and counts for nothing."""
    keyed = _keyed(docs)
    found = contained_items(keyed.select(F.col("_key").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"), shortest=5)
    dropped = Scratch(spark, "decontamination").keep(found.select(F.col("doc_id").alias("_key")).distinct(), "dropped")
    return join_by_size(keyed, dropped, "_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of sequences of at most 2,048 ids."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    scratch, docs = Scratch(spark, "pipeline"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
