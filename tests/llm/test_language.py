import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import language


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up words of two languages with different letters."""
    rng = random.Random(6)
    letters = {"xa": "abcdefgh", "xb": "ghijklmné"}
    rows = []
    for i in range(400):
        lang = rng.choice(list(letters))
        words = ("".join(rng.choices(letters[lang], k=5)) for _ in range(rng.randrange(3, 60)))
        rows.append((i, " ".join(words), lang))
    rows += [(None, None, "xa"), (None, "", "xb"), (1, "no language", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = language.ByteTagger.new(["a", "b", "c"], 4, rng)
    windows, labels = rng.integers(0, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    for name in model.FIELDS:
        setattr(model, name, getattr(model, name).astype(np.float64))
    _, grad = model.gradients(windows, labels)
    for name in model.FIELDS:
        weights = getattr(model, name)
        at = np.unravel_index(np.abs(grad[name]).argmax(), weights.shape)
        kept, losses = weights[at], []
        for step in (1e-2, -1e-2):
            weights[at] = kept + step
            losses.append(model.gradients(windows, labels)[0])
        weights[at] = kept
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(grad[name][at], rel=0.02)


def test_held_out_texts_are_named(labelled):
    model = language.train(labelled.where("doc_id % 4 != 0 or doc_id is null"), steps=120)
    named = language.identify(labelled.where("doc_id % 4 = 0 and lang is not null"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in named]) > 0.95
    assert all(0 <= r.score <= 1 for r in named)


def test_odd_texts(spark, labelled):
    model = language.train(labelled, steps=40)
    rows = [(None,), ("",), ("12 + 3!",), ("abc",), ("abc",), ("abca " * 100_000,)]
    docs = spark.createDataFrame(rows, "text string").withColumn("score", F.lit("extra"))
    got = [(r.lang_pred, r.score > 0) for r in language.identify(docs, model).collect()]
    assert got[:3] == [("und", False)] * 3 and got[3] == got[4] and got[5] == ("xa", True)
    assert language.identify(docs.limit(0), model).count() == 0
    assert language.train(labelled.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language, "fit", lambda windows, *_: learned.append(len(windows)))
    rows = [("the same text", "xa")] * 3000 + [(f"text {i}", "xa") for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    language.train(docs, documents_per_language=1000, windows_per_document=1)
    language.train(docs, documents_per_language=100, windows_per_document=1)
    assert learned[0] == 401
    assert 60 < learned[1] < 140
