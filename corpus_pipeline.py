"""Prepare a document table for training a language model: filter, remove copies and benchmark text, encode.

Every stage decides about rows by id and text together: rows may share an id or have none, and rows that are equal in
both are one document and stay or go together. NULL and empty texts have no near copies and no
benchmark text; they stay as far as the quality model lets them. Empty tables stay empty. All columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.llm import line_dedup, phrase_index, quality, sampled_pieces, shingle_join
from snapmetrics.llm.jobs import piece_model, table
from snapmetrics.llm.stored import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model scores at least 0.5; it learns from the folder's labels."""
    model = quality.fit(docs, table(spark, folder, "labels"), folds=3, fold=1)
    return docs.where(quality.quality(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stood earlier, ``n_chars`` counted anew; those made of such lines only go."""
    kept = line_dedup.without_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    kept = kept.where(~changed | (F.col("text") != ""))
    return kept.withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group at Jaccard similarity 0.8 on five-word shingles.

    Of texts with one id the smallest hash counts as first, and rows without an id come last.
    """
    place = F.struct(F.isnull("doc_id").alias("keyless"), "doc_id", F.xxhash64("text").alias("body"))
    rows = docs.select(place.alias("doc_id"), "text")
    groups = shingle_join.near_duplicate_groups(rows, size=5, percent=80)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, place == copies["copy"], "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten-word window of the folder's benchmark items."""
    row = F.xxhash64("doc_id", "text")
    found = phrase_index.contamination(docs.select(row.alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    found = found.where("n_hit > 0").select(F.col("doc_id").alias("leak"))
    return docs.join(found, row == found["leak"], "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ids of a sampled segmentation, and whether they decode to the text.

    Columns named ``piece_ids`` and ``lossless`` are replaced.
    """
    pieces = sampled_pieces.sample_pieces(F.col("text"), F.col("doc_id"), piece_model())
    rows = docs.drop("piece_ids", "lossless").select(F.struct("*").alias("row"), pieces.alias("pieces"))
    return rows.select("row.*", "pieces.*")


STAGES = [
    ("quality", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
