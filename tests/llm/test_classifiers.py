"""Quality and toxicity models: accuracy on documents that were not used for fitting."""

from __future__ import annotations

import random

import numpy as np

from regimelens.llm import quality, toxicity
from regimelens.llm.boosting import BoostedTrees
from regimelens.llm.texts import labelled_sample, training_sample

SYLLABLES = "an be co du el fi ga ho in ju ka lo mi no or pa qu re so ti".split()


def word(rng):
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def documents(rng, n):
    """Invented texts; junk repeats one word or is full of marks, and toxic ones hold made-up insults."""
    rows = []
    for i in range(n):
        words = [word(rng) for _ in range(rng.randint(20, 300))]
        good, toxic = rng.random() < 0.6, rng.random() < 0.4
        if not good:
            words = [words[0]] * len(words) if rng.random() < 0.5 else [w + rng.choice(["%%", "$$"]) for w in words]
        if toxic:
            for _ in range(rng.randint(1, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(["zonk", "blarg", "vrux"]) + rng.choice(["", "en", "ish"]))
        rows.append((i, " ".join(words), int(good), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = documents(random.Random(4), 900)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, *_ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows[:600]] + [(None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in quality.quality(docs, quality.fit_model(docs, labels)).collect()}
    assert np.mean([scored[i].predicted == q for i, _, q, _ in rows[600:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.values())
    graded = {r.doc_id: r for r in toxicity.toxicity(docs, toxicity.fit_model(docs, labels)).collect()}
    assert np.mean([graded[i].toxic == t for i, *_, t in rows[600:]]) > 0.95
    assert all(0 <= r.severity <= 3 for r in graded.values())


def test_empty_inputs(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in quality.quality(docs, quality.fit_model(docs, labels)).collect()] == [0.5] * 3
    assert [r.toxic for r in toxicity.toxicity(docs, toxicity.fit_model(docs, labels)).collect()] == [0] * 3


def test_long_texts_are_sampled_in_part(spark):
    texts = {1: "ab" * 400 + " key 77 " + "cd" * 400, 2: "short 5", 3: "", 4: None, 5: "xyz" * 300, 6: "9" + "q" * 500}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, quality int")
    found = labelled_sample(docs, labels, "quality", 10, max_chars=60)
    assert sorted(len(t) for t, _ in found) == [0, 7, 60, 60, 60]
    assert all(any(t in (own or "") and i % 2 == label for i, own in texts.items()) for t, label in found)
    held = training_sample(docs, "[0-9]", 10, max_chars=60)
    assert len(held) == 3 and all(any(c.isdigit() for c in t) and len(t) <= 60 for t in held)


def test_score_does_not_depend_on_the_batch():
    model = quality.Network()
    texts = ["", "a", "b" * 128, "c d " * 5000, "é" * 127]
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts], atol=1e-6)


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = BoostedTrees().fit(x[:1500], y[:1500])
    assert ((model.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_thresholds_are_ordered():
    rng = random.Random(6)
    texts = [{"base", *(["bad"] * (g > 0)), *(["worse"] * (g > 1))} for g in (rng.randint(0, 2) for _ in range(300))]
    model = toxicity.OrdinalRegression.fit(texts, [len(t) - 1 for t in texts])
    assert list(model.thresholds) == sorted(model.thresholds)
    scores = [s for s, _ in model.score(["base", "base bad", "base bad worse"])]
    assert scores == sorted(scores) and scores[2] > scores[0] + 1
