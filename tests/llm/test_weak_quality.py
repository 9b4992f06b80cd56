"""The quality scorer on texts whose quality is known but was not shown to it."""

from __future__ import annotations

import os
import random

import numpy as np

from vitrine.llm.corpus import text_parts
from vitrine.llm.weak_quality import BAD, GOOD, QualityModel, describe, estimate_accuracies, good_documents, score_quality


def test_accuracies_are_recovered():
    made = np.random.default_rng(3)
    bad = made.random(20_000) < 0.2
    wrong = np.array([0.05, 0.1, 0.15, 0.2, 0.25, 0.3])
    seen = np.where((made.random((len(bad), 6)) < wrong) ^ bad[:, None], BAD, GOOD)
    patterns, place, counts = np.unique(seen, axis=0, return_inverse=True, return_counts=True)
    judged = estimate_accuracies(patterns, counts.astype(float))[place] > 0.5
    assert (judged == bad).mean() > 0.93  # the heuristics themselves are right in 0.70 to 0.95 of cases


def test_agrees_with_held_back_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_quality(docs, QualityModel.train(docs))
    assert scored.columns == [*docs.columns, "quality", "keep"] and scored.count() == docs.count()
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "good"), "doc_id").collect()
    good, bad = ([r.keep for r in rows if r.good == label] for label in (1, 0))
    assert np.mean(good) > 0.98
    assert np.mean(bad) < 0.1


def test_odd_rows(spark):
    made = random.Random(1)
    rows = [(i, " ".join(made.choices(["the", "cat", "sat,", "on", "a", "mat."], k=30)), i) for i in range(20)]
    docs = spark.createDataFrame(rows + [(90, None, 0), (91, "", 0), (91, "", 0), (92, "$" * 10_000, 0)],
                                 "doc_id long, text string, keeps int")
    got = score_quality(docs, QualityModel.train(docs)).collect()
    assert len(got) == 24 and all(0 <= r.quality <= 1 for r in got)
    none = docs.limit(0)
    assert score_quality(none, QualityModel.train(none)).count() == 0


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Some plain words, and more of them.", "a", "b")],
                                 "doc_id long, text string, quality string, keep string")
    model = QualityModel.train(docs)
    assert dict(score_quality(docs, model).dtypes)["quality"] == "double"
    assert [tuple(r) for r in good_documents(docs, model).collect()] == [tuple(docs.first())]


def test_parts_of_long_texts_add_up(monkeypatch):
    text = "Made-up words, some in Capitals, and 12 marks *** for this test. " * 40
    whole = describe(text)
    monkeypatch.setattr("vitrine.llm.weak_quality.text_parts", lambda text: text_parts(text, 500))
    for one, added in zip(whole, describe(text)):
        assert np.allclose(one, added, atol=0.01)
