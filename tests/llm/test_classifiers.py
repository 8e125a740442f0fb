"""Language, quality and toxicity models: accuracy on rows they never saw, and odd rows."""

import random

import numpy as np
import pytest

from sectorflow.llm import language, quality, toxicity
from sectorflow.llm.common import labelled_texts

WORDS = {
    "en": "the house and water with people from their garden which would never change before winter".split(),
    "de": "das Haus und Wasser mit Menschen aus ihrem Garten welches sich niemals ändern würde vor Winter".split(),
    "fr": "la maison et eau avec gens de leur jardin qui ne changerait jamais avant hiver".split(),
}
ODD_TEXTS = [None, "", "   \n", "12 34 !!", "the house " * 50_000]


def sentence(rng, words, n=25):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "x", 0.5) for i, t in enumerate(ODD_TEXTS)] + [(None, "the house", "x", 0.5), (0, None, "x", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score double")


def test_language_of_unseen_texts(spark, odd_documents):
    rng = random.Random(1)
    rows = [(i, sentence(rng, WORDS[lang]), lang) for i in range(300) for lang in [rng.choice(list(WORDS))]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(frame.where("doc_id < 200"))
    got = {r.doc_id: r for r in language.identify_language(frame.where("doc_id >= 200"), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[200:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())
    odd = language.identify_language(odd_documents, model).collect()
    assert len(odd) == 7
    assert [r.lang_pred for r in sorted(odd, key=lambda r: (r.doc_id is None, r.doc_id or 0))] == ["und"] * 5 + ["en"] * 2
    assert language.train_language_model(frame.limit(0)) is None
    assert {r.lang_pred for r in language.identify_language(frame, None).collect()} == {"und"}


def test_temperature_matches_confidence_to_accuracy():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 4000)
    right = rng.random(4000) < 0.8
    logits = np.zeros((4000, 2))
    logits[np.arange(4000), np.where(right, labels, 1 - labels)] = 9.0
    t = language.fit_temperature(logits, labels)
    assert abs(1 / (1 + np.exp(-9.0 / t)) - 0.8) < 0.03


def labelled(spark, rng, good, bad, n=400):
    rows = [(i, sentence(rng, good if i % 2 else bad), i % 2) for i in range(n)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, y) for i, _, y in rows] + [(None, 1, 1), (1, None, None)],
                                   "doc_id long, quality int, toxic int")
    return documents, labels


def accuracy(scored, folds, fold):
    held = scored.where(quality.crc_fold(scored["doc_id"], folds, fold)).collect()
    assert len(held) > 50
    return np.mean([(r.score >= 0.7) == bool(r.doc_id % 2) for r in held])


def test_quality_of_held_out_texts(spark, odd_documents):
    documents, labels = labelled(spark, random.Random(2), WORDS["en"], "click BUY now $$$ free >>> win cash".split())
    model = quality.train_quality_model(documents, labels)
    assert accuracy(quality.score_quality(documents, model), quality.FOLDS, quality.HELD_FOLD) > 0.95
    odd = quality.score_quality(odd_documents, model).collect()
    assert len(odd) == 7 and all(0 <= r.score <= 1 for r in odd)
    empty = spark.createDataFrame([(i, "") for i in range(1000, 1040)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, 1, 0) for i in range(1000, 1040)], labels.schema)
    taught = quality.train_quality_model(documents.union(empty), labels.union(marks))
    assert min(r.score for r in quality.score_quality(empty, taught).collect()) > 0.7
    untaught = quality.train_quality_model(documents, labels.limit(0))
    assert quality.score_quality(documents, untaught).count() == 400


def test_toxicity_of_held_out_texts(spark, odd_documents):
    documents, labels = labelled(spark, random.Random(3), WORDS["en"] + ["you", "idiot", "stup1d"], WORDS["en"])
    model = toxicity.train_toxicity_model(documents, labels)
    assert accuracy(model.add_score(documents), toxicity.FOLDS, toxicity.HELD_FOLD) > 0.9
    odd = model.add_score(odd_documents, "toxic").collect()
    assert len(odd) == 7 and all(0 <= r.toxic <= 1 for r in odd)
    clashing = documents.selectExpr("*", "doc_id as _raw", "text as _score", "1 as row")
    assert model.add_score(clashing).columns == [*clashing.columns, "score"]
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns and 180 <= kept.count() <= 230
    assert toxicity.drop_toxic(documents, labels.limit(0)).count() == 400


def test_texts_stay_in_place_when_labelled_ones_are_chosen(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 40, 2)], "doc_id long, toxic int")
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as for tables of any size
    try:
        chosen = labelled_texts(documents, labels, "toxic", 1000, 3, 1)
        assert "SortMergeJoin" not in chosen._jdf.queryExecution().executedPlan().toString()
        assert 0 < chosen.count() <= 20
    finally:
        spark.conf.set(size, before)
