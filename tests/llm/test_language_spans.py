"""Languages of single and mixed texts; the labelling against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np

from vitrine.llm.corpus import text_parts
from vitrine.llm.language_spans import LanguageModel, best_path, held_out, label_languages

# made-up sentences of everyday words
WORDS = {"en": "the house and this water with that which have been thing where through",
         "de": "das haus und dieses wasser mit der welche haben gewesen ding durch nicht",
         "el": "το σπίτι και αυτό το νερό με που έχουν πράγμα όπου μέσα"}


def test_path_is_the_best_of_all():
    made = np.random.default_rng(1)
    sizes = [1, 5, 3, 6, 1]
    scores, starts = made.normal(size=(sum(sizes), 3)) * 2, np.cumsum([0, *sizes[:-1]])
    got = best_path(scores, starts, 1.5)

    def value(part, labels):
        return sum(part[i, k] for i, k in enumerate(labels)) - 1.5 * sum(a != b for a, b in zip(labels, labels[1:]))

    for start, size in zip(starts, sizes):
        part = scores[start:start + size]
        best = max(value(part, labels) for labels in product(range(3), repeat=size))
        assert np.isclose(value(part, got[start:start + size].tolist()), best)


def test_mixed_text_is_split_into_spans(spark):
    rows = [(i, " ".join(np.random.default_rng(i).permutation(WORDS[lang].split())), lang)
            for i, lang in enumerate([*WORDS] * 30)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "some text", None)], "doc_id long, text string, lang string")
    model = LanguageModel.train(docs.where(~held_out()))
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert (got[900].lang_pred, got[900].score, got[900].lang_spans) == ("und", 0.0, [])
    english, german = WORDS["en"], WORDS["de"]
    (lang, score, spans), digits = model.label([f"{english}. {german} σπίτι", "123 !"])
    assert [s["lang"] for s in spans] == ["en", "de", "el"]
    assert spans[0] == {"start": 0, "end": len(english), "lang": "en"} and 0 < score < 1
    assert digits == ("und", 0.0, [])


def test_long_texts_are_labelled_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(WORDS.items())],
                                 "doc_id long, text string, lang string")
    model = LanguageModel.train(docs)
    text = f"{WORDS['en']} " * 9 + f"{WORDS['de']} " * 9
    whole = model.label([text, "the house"])
    monkeypatch.setattr("vitrine.llm.language_spans.text_parts", lambda text: text_parts(text, 150))
    assert model.label([text, "the house"]) == whole and [s["lang"] for s in whole[0][2]] == ["en", "de"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert label_languages(docs, LanguageModel.train(docs)).first().lang_pred == "und"
