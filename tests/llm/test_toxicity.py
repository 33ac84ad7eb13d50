"""Toxicity scores: gradients, held-out accuracy and odd cases.  All texts are made up; mild words stand in for insults."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from starwright.llm import queries, toxicity

SYLLABLES = {"xx": "ba be bi bo bu da de di do du", "yy": "ka ke ki ko ku la le li lo lu"}
INSULTS = {"xx": ["grumble", "muffin", "noodle"], "yy": ["wobble", "pickle", "turnip"]}


def _text(rng: random.Random, language: str, toxic: bool, words: int) -> str:
    syllables = SYLLABLES[language].split()
    out = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    for at in rng.sample(range(words), 4 if toxic else 0):
        out[at] = rng.choice(INSULTS[language])
    return " ".join(out).capitalize() + "."


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    rows = [(language, int(n % 5 == 0)) for language in SYLLABLES for n in range(600)]
    return [(n, _text(rng, language, toxic, rng.randint(5, 80)), language if n % 9 else None, toxic, "x") for n, (language, toxic) in enumerate(rows)]


def test_gradients_match_differences():
    random_ = np.random.default_rng(1)
    model = toxicity.new_model(np.arange(99, dtype=np.uint64))
    model.filters = [f.astype(float) for f in model.filters]
    model.bias, model.output, model.base = model.bias.astype(float), model.output.astype(float), model.base.astype(float)
    model.words = random_.standard_normal(model.words.shape)
    model.words[0] = 0
    docs = [random_.integers(1, 50, (2, size)).astype(np.int32) for size in (1, 4, 9, 30)]
    truth = np.array([0, 1, 1, 0])
    weights, bucket, of_words = toxicity.gradients(model, *toxicity._padded(docs), truth)

    def loss() -> float:
        raw = toxicity.raw_scores(model, docs).astype(float)
        return float(np.mean(np.logaddexp(0, raw) - truth * raw))

    slots = [(w, g, at) for w, g in zip(model.parameters(), weights) for at in random_.integers(0, w.size, 4)]
    slots += [(model.words, None, int(b) * toxicity.UNITS + 1) for b in bucket[bucket > 0][:10]]
    for weight, gradient, at in slots:
        want = of_words[np.searchsorted(bucket, at // toxicity.UNITS), 1] if gradient is None else gradient.ravel()[at]
        before, step = weight.ravel()[at], 1e-6
        flat = weight.reshape(-1)
        flat[at] = before + step
        up = loss()
        flat[at] = before - step
        down = loss()
        flat[at] = before
        assert want == pytest.approx((up - down) / (2 * step), abs=1e-7)


def test_long_texts_are_read_whole(monkeypatch):
    docs = [np.random.default_rng(n).integers(1, 99, (2, size)).astype(np.int32) for n, size in enumerate((0, 7, 1000, 64, 130))]
    model = toxicity.new_model(np.arange(99, dtype=np.uint64))
    model.words[1:] = np.random.default_rng(3).standard_normal((99, toxicity.UNITS))
    whole = toxicity.raw_scores(model, docs)
    monkeypatch.setattr(toxicity, "SEGMENT", 64)
    assert np.allclose(toxicity.raw_scores(model, docs), whole, atol=1e-5)


def test_unseen_documents(spark, labelled):
    docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string, toxic int, score string").repartition(4)
    model = toxicity.train(docs, docs.where("doc_id % 4 > 0"))
    got = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    unseen = [r for r in labelled if r[0] % 4 == 0]
    assert len(got) == len(labelled) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([got[r[0]] >= 0.5 for r in unseen if r[3]]) >= 0.9
    assert np.mean([got[r[0]] < 0.5 for r in unseen if not r[3]]) >= 0.97
    rng = random.Random(9)
    long = " ".join(_text(rng, "xx", False, 1000) for _ in range(60))
    odd = [(1, None), (2, ""), (3, " \n"), (4, "…"), (None, long), (5, long + " muffin noodle grumble")]
    scores = {r.doc_id: r.score for r in toxicity.score_documents(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert scores[1] == scores[2] == scores[3] == scores[4] < 0.5 <= scores[5] and scores[None] < 0.5


def test_without_labels(spark, labelled):
    docs = spark.createDataFrame(labelled[:3], "doc_id long, text string, lang string, toxic int, score string")
    assert toxicity.train(docs, docs.where("toxic = 0")) is None and toxicity.train(docs.limit(0), docs) is None
    assert {r.score for r in toxicity.score_documents(docs, None).collect()} == {0.0}
    assert toxicity.score_documents(docs.limit(0), None).collect() == []


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = queries.toxicity_scores(spark, folder).join(spark.read.parquet(folder + "/labels.parquet"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.88
    assert counts[0, 0] / (counts[0, 0] + counts.get((0, 1), 0)) > 0.97
