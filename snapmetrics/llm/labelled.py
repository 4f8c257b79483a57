"""Labelled documents for training, without those held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 2**20


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the test fold: CRC-32 of its key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """``text`` and integer ``label`` of about ``rows`` labelled documents at most, never held-out ones.

    A hash of the key decides which rows stay if there are more. NULL labels are left out, and
    of several labels of one document the largest counts.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out("doc_id", folds, fold)).select("doc_id", F.col(label).cast("int").alias("label")).groupBy("doc_id").agg(F.max("label").alias("label"))
    share = int(min(1, rows / max(1, known.count())) * _STEPS)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < share)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id").select("text", "label")
