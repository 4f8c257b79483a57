"""Jobs over the stored text tables: each reads a table folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import filter_audit, fingerprints, host_rules, line_dedup, phrase_index, quality, sampled_pieces, shards, shingle_join, token_counts, toxicity, url_filter
from .labelled import held_out

#: Crawl policy of the page table: host with path prefix, and what to do with matching URLs.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Host names of advertising, gambling and adult sites, blocked under each of the domains.
BLOCKED_NAMES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_DOMAINS = ("example.com", "example.net", "example.org")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """The piece model at ``path``; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return sampled_pieces.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` of every document."""
    docs = table(spark, folder, "documents")
    pieces = sampled_pieces.sample_pieces(F.col("text"), F.col("doc_id"), piece_model())
    return docs.select("doc_id", pieces.alias("p")).select("doc_id", "p.piece_ids", F.size("p.piece_ids").alias("n_pieces"), "p.lossless")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page."""
    blocked = [f"{name}.{domain}/" for name in BLOCKED_NAMES for domain in BLOCKED_DOMAINS]
    judged = url_filter.url_verdicts(spark, F.col("url"), URL_RULES, blocked)
    return table(spark, folder, "pages").select("page_id", judged.alias("v")).select("page_id", "v.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: counts of words hit and of items, and a digest of their ids."""
    found = phrase_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "n_near",
    )


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Piecewise fingerprint of every document and its likeness to an edited copy and to the next document."""
    return fingerprints.edit_survey(table(spark, folder, "documents"))


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every document."""
    pieces = sampled_pieces.vocabulary(piece_model())
    counts = token_counts.piece_counts(F.col("text"), pieces)
    return table(spark, folder, "documents").select("doc_id", counts.alias("c")).select("doc_id", "c.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the ``held_out`` quarter."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"), folds=4, fold=2)
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the ``held_out`` third."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"), folds=3, fold=1)
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stood earlier, and the number of lines removed."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 8 shuffled shards, with size and checksum of its text as it arrives there."""
    placed = shards.shuffled_shards(table(spark, folder, "documents"), 8)
    text = F.coalesce("row.text", F.lit(""))
    return placed.select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shards.shard_of(F.col("row.doc_id"), 9).alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of Jaccard similarity 0.9 on three-word shingles."""
    return shingle_join.near_duplicate_groups(table(spark, folder, "documents"), size=3, percent=90)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it and its source pass."""
    return host_rules.judge(table(spark, folder, "documents"), host="source")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per source, at each step of each of their orders."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"), part="source")
