"""One function per corpus job: (spark, tables_dir) -> DataFrame.

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<table>.parquet``. Each job runs an operator with production parameters over
its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import (
    bpe,
    collocations,
    decontaminate,
    html_text,
    jaccard_join,
    licenses,
    personal_data,
    quality_rules,
    suffix_dedup,
    token_alignment,
    token_counts,
    toxicity,
    warc,
)
from marketstar.llm.scratch import Scratch


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it is good enough to keep."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, scored by a model learned from the labels of documents not held out."""
    documents = _table(spark, tables_dir, "documents")
    scores = toxicity.score_documents(documents, toxicity.fit(documents, _table(spark, tables_dir, "labels")))
    return scores.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans found."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.PATTERN_KINDS],
        F.sha2(listed("patterns"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages that stand earlier, and a digest of the rest."""
    found = suffix_dedup.remove_repeated(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to a web archive, look all of them up in its index and read their records back.

    The archive is a new folder within ``spark.checkpoint.dir``.
    """
    pages = _table(spark, tables_dir, "pages")
    with Scratch(spark) as scratch:
        folder = f"{scratch.folder}/archive"
        index = warc.build_index(warc.write_archives(pages, folder), folder)
        found = warc.find_captures(pages, index, folder)
        records = warc.read_records(found, folder, with_payload=False)
        return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").checkpoint()


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, with their frequencies and scores."""
    with Scratch(spark) as scratch:
        return collocations.mine_collocations(_table(spark, tables_dir, "documents"), scratch).checkpoint()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the aligned groups."""
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    with Scratch(spark) as scratch:
        scored = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), scratch)
        return scored.select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
        ).checkpoint()
