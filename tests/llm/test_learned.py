"""Learned scores on labelled documents that the models have not seen, and on odd texts."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmetrics.llm import jobs, quality, toxicity


def outcomes(scored, labels, label):
    """Held-out documents as counts per (label, prediction)."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    found = scored.where("held_out").join(known, "doc_id").groupBy("label", "predicted").count().collect()
    return {(r.label, r.predicted): r["count"] for r in found}


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark, data_root):
    folder = f"{data_root}/sf0.1"
    n = outcomes(jobs.toxic_documents(spark, folder), jobs.table(spark, folder, "labels"), "toxic")
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.01 * (n[0, 0] + n.get((0, 1), 0))


def test_quality_of_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    n = outcomes(jobs.document_quality(spark, folder), jobs.table(spark, folder, "labels"), "quality")
    assert n.get((0, 1), 0) + n.get((1, 0), 0) <= 0.01 * sum(n.values())


@pytest.mark.parametrize("module, score, label", [(toxicity, toxicity.toxicity, "toxic"), (quality, quality.quality, "quality")])
def test_every_text_has_a_score(spark, module, score, label):
    texts = [None, "", " \n", "☃", "w" * 5000, "a plain sentence about rain", "a plain sentence about rain"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "no key")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)] + [(2, None), (None, 1)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        model = module.fit(docs, known, folds=3, fold=1)
        scores = [r[0] for r in docs.select(score(F.col("text"), model)).collect()]
        assert len(scores) == 8 and all(0 <= x <= 1 for x in scores) and scores[5] == scores[6]
    assert docs.limit(0).select(score(F.col("text"), module.fit(docs.limit(0), labels, folds=3, fold=1))).count() == 0


def test_restored_words_are_the_likeliest_of_all_readings():
    rng = np.random.default_rng(3)
    model = np.log(rng.dirichlet(np.ones(toxicity.N_CLASSES), (toxicity.N_CLASSES, toxicity.N_CLASSES))).astype(np.float32)
    restore = toxicity.Restorer(model)

    def log(letters):
        places = [0, 0, *(ord(x) - 96 for x in letters), 0]
        return sum(float(model[a][b][c]) for a, b, c in zip(places, places[1:], places[2:], strict=False))

    # Made-up disguised words without repeats, so that every reading has one letter a symbol.
    for disguised in ("h*ll0", "1d1ot", "s!*l|y", "*b*c*d"):
        readings = ["".join(x) for x in product(*(toxicity.LOOKALIKES.get(c, c) for c in disguised.replace("ll", "l")))]
        assert restore[disguised.replace("ll", "l")] == max(readings, key=log)


def test_restoring_takes_time_in_proportion_to_length():
    restore = toxicity.Restorer(np.zeros((toxicity.N_CLASSES,) * 3, np.float32))
    assert len(restore["a1" * 500_000]) == 1_000_000
