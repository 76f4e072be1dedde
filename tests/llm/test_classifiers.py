"""Language, quality and toxicity models: held-out accuracy on the tables, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import jobs, language, quality, toxicity
from ledgerlens.llm.samples import LabelledSample
from ledgerlens.llm.tables import read_table


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def test_language_of_held_out_documents(spark, large_dir):
    truth = read_table(spark, large_dir, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, large_dir).join(truth, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.99 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_held_out_documents(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    rows = jobs.document_quality(spark, large_dir).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.93 * len(rows)


def test_all_of_a_long_text_counts_for_its_quality():
    # Made-up languages of random words, one for good texts and one for bad ones.
    rng = np.random.default_rng(5)
    words = {label: ["".join(rng.choice(list("abcdefghijklmnop"), 7)) for _ in range(3000)] for label in (0, 1)}

    def text(label: int, count: int) -> str:
        return " ".join(rng.choice(words[label], count))

    good, bad = (quality._dictionary([text(label, 1000) for _ in range(60)]) for label in (1, 0))
    compressors = quality.Compressors(good, bad)
    short, long = compressors.difference(text(1, 1500)), compressors.difference(text(1, 300_000))
    assert short > 0 and long == pytest.approx(short, rel=0.2)
    assert compressors.difference(text(0, 20_000) + text(1, 200_000)) > short / 2
    assert compressors.difference(text(1, 20_000) + text(0, 200_000)) < -short / 2


def test_toxicity_of_held_out_documents(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    rows = jobs.document_toxicity(spark, large_dir).join(labels, "doc_id").filter("held_out").collect()
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.6 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)


def test_odd_texts_have_a_result(spark):
    # Made-up texts, one of them a marked example for each model.
    texts = [None, "", " \n", "12 34 --", "a", "hello there you vile troll. Fine day.", "x " * 50_000]
    docs = spark.createDataFrame([(i, t, "old", "en" if i % 2 else "de") for i, t in enumerate(texts)],
                                 "doc_id int, text string, score string, lang string")
    found = {r.doc_id: r for r in language.detect_language(docs, language.fit_language_model(docs)).collect()}
    assert [found[i].lang_pred == "und" for i in range(7)] == [True] * 4 + [False] * 3
    assert {r.lang_pred for r in language.detect_language(docs, None).collect()} == {"und"}

    sample = LabelledSample(["good day to all of you"] * 30 + ["zz!! qq!! xx!!"] * 30, [1] * 30 + [0] * 30, {1: 30, 0: 30})
    for model in (quality.fit_quality_model(sample), None):
        assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())

    toxic = [f"hello number{i}. you vile troll" for i in range(40)]
    clean = [f"hello number{i}. you fine folk" for i in range(40)]
    model = toxicity.fit_toxicity_model(LabelledSample(toxic + clean, [1] * 40 + [0] * 40, {1: 40, 0: 40}))
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [rows[i].predicted for i in range(7)] == [0, 0, 0, 0, 0, 1, 0]
    assert [(s.start, s.sentence) for s in rows[5].toxic_sentences] == [(0, "hello there you vile troll")]
    assert toxicity.fit_toxicity_model(LabelledSample([], [], {})) is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit_language_model(docs) is None
    assert language.detect_language(docs, None).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.learn_quality(docs, labels)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).count() == 0
