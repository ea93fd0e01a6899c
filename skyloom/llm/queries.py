"""The corpus operators as ready-made jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyloom.llm import language, near_duplicates as near, quality, toxicity
from skyloom.llm.decontamination import contained_items
from skyloom.llm.divergence import source_differences
from skyloom.llm.licenses import find_licences
from skyloom.llm.packing import pack
from skyloom.llm.page_text import main_text
from skyloom.llm.similar_vectors import similar_vectors
from skyloom.llm.storage import Scratch
from skyloom.llm.warc import read_archive, write_archive
from skyloom.llm.whitening import whiten
from skyloom.session import configure


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return configure(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near.near_duplicates(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the ids."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", language.held_out("doc_id", 3, 1))
    trees = language.learn(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language.identify(docs.select("doc_id", "held_out", "text"), trees).drop("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", language.held_out("doc_id", 5, 0).alias("held_out"))
    labels = table(spark, tables_dir, "labels").where(~language.held_out("doc_id", 5, 0))
    return toxicity.score(docs, toxicity.learn(docs, labels)).select("doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of the ids."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", language.held_out("doc_id", 4, 2).alias("held_out"))
    rows = quality.described(docs, Scratch(spark, "quality"))
    labels = table(spark, tables_dir, "labels").where(~language.held_out("doc_id", 4, 2))
    return quality.score(rows, quality.learn(rows, labels))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near copies of the same label and their group."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences of at most 2,048 ids, with a checksum of each piece."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack(table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as it reads back from a web archive to which all pages were written.

    The size and digest are those of the decoded content; a revisit has those
    of the response that it refers to.
    """
    scratch = Scratch(spark, "archive")
    folder = f"{scratch.folder}/warc"
    write_archive(table(spark, tables_dir, "pages"), folder)
    records = scratch.keep(read_archive(spark, folder).select(
        "record_id", F.col("page_id").cast("long").alias("page_id"), "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).alias("payload_digest"), F.substring_index("digest", ":", -1).alias("stated")), "records")
    originals = records.where("record_type = 'response'").join(
        records.where("record_type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi").select(
        F.col("payload_digest").alias("stated"), F.col("payload_bytes").alias("bytes"), F.col("page_id").alias("original"))
    return records.join(originals, "stated", "left").select(
        "page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), F.coalesce("payload_digest", "stated").alias("payload_digest"),
        "record_type", F.when(F.col("record_type") == "revisit", F.col("original")).alias("refers_to"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return find_licences(table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's use of words is from that of the other sources and of its language."""
    return source_differences(table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four leading components of all distinct ones, each scaled to unit variance."""
    return whiten(table(spark, tables_dir, "embeddings"))
