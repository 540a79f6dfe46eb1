"""Prepare a corpus for language-model training, from raw documents to token ids.

Each stage is written as Parquet and read again by the next one, so a stage that
fails is repeated from its input, not from the start. Empty tables pass through
all stages, and further columns of the documents are kept until the last one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import bpe, decontaminate, jaccard_join, personal_data, quality_rules
from marketstar.llm.scratch import shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, among them null, empty and blank texts."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are texts of one document, of which equal ones stay once.
    Documents without an id all stay.
    """
    copies = jaccard_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    # Only the few ids with several rows have their texts shuffled.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(repeated.union(copies), "doc_id", "left_anti").select(docs.columns)
    several = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").select(docs.columns)
    return once.union(several.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; where several rows share an id, all of them."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in each row; null and empty texts stay as they are."""
    return personal_data.redact_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers, and their number; a null text has none."""
    encoded = bpe.encode_documents(docs)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table.

    The stages' tables stay in a new folder within ``spark.checkpoint.dir``.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
