"""The corpus pipeline's stages on odd rows. All texts are made up for the tests."""

from collections import Counter

import corpus_pipeline


def sentence(seed, n=60):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 5000}" for i in range(n))


def write(spark, folder, rows, items=(("i1", sentence(900, 12)),)):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, p string, component_id long, lossless string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(4)], "doc_id long, quality int, toxic int").limit(0).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def row(key, text):
    return key, text, "en", "s", len(text or ""), "p", 1, "x"


def test_stages_tell_rows_apart_by_id_and_text(spark, tmp_path):
    clean, near = sentence(1), sentence(1) + " more"
    leak = sentence(2) + " " + sentence(900, 12)
    docs = write(spark, str(tmp_path), [row(5, clean), row(7, near), row(5, sentence(3)), row(None, near + " more"), row(None, sentence(4)), row(5, leak), row(None, leak + " x " + sentence(5)), row(8, None), row(9, "")])
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near copies"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(5, clean), (5, sentence(3)), (None, sentence(4)), (5, leak), (None, leak + " x " + sentence(5)), (8, None), (9, "")]
    )
    kept = stages["benchmark text"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == 7 and kept.where(kept.text.contains(sentence(900, 12))).count() == 0
    coded = stages["pieces"](spark, docs, str(tmp_path))
    assert coded.columns == [*docs.columns[:-1], "piece_ids", "lossless"]
    assert [r.lossless for r in coded.where("doc_id is not null").orderBy("doc_id", "text").collect()] == [True, True, True, True, None, True]


def test_the_pipeline_runs_on_an_empty_table(spark, tmp_path):
    write(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
