"""The logistic spam model against a direct minimisation of its loss on made-up messages."""

from __future__ import annotations

import random

import numpy as np

from msgstats.operators import logistic
from msgstats.operators.logistic import score_with_logistic_model, train_logistic_model

COLUMNS = "id long, is_train int, true_label int, content string"


def _loss(x, y, weights, intercept, penalty):
    z = x @ weights + intercept
    return np.mean(np.logaddexp(0, z) - y * z) + penalty / 2 * (weights**2).sum()


def _least_loss(x, y, penalty):
    """Newton's method, which is exact on a table this small."""
    x1, values = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([penalty] * x.shape[1] + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x1 @ values))
        bend = (x1 * (p * (1 - p))[:, None]).T @ x1 / len(x) + ridge
        values -= np.linalg.solve(bend, x1.T @ (p - y) / len(x) + ridge @ values)
    return _loss(x, y, values[:-1], values[-1], penalty)


def test_loss_is_the_smallest_possible(spark, tmp_path):
    rng = random.Random(5)
    spam, ham, both = ["win", "prize", "now"], ["lunch", "home"], ["the", "to", "a", "漢"]
    texts = [(int(rng.random() < 0.3), None) for _ in range(300)]
    texts = [(y, " ".join(rng.choices((spam if y else ham) + both * 2, k=rng.randint(0, 9)))) for y, _ in texts]
    texts += [(1, "win prize now win"), (0, "win"), (1, ""), (0, None), (0, "once")]
    rows = [(i, 1, y, text) for i, (y, text) in enumerate(texts)]
    rows += [(900, 0, 1, "held out"), (901, 1, None, "unlabelled"), (902, 1, 7, "other")]
    messages = spark.createDataFrame(rows, COLUMNS)
    path = str(tmp_path / "model")
    train_logistic_model(messages).write.parquet(path)
    model = spark.read.parquet(path)
    found = {r["word"]: r["weight"] for r in model.collect()}
    words = sorted({w for _, text in texts for w in (text or "").split()})
    assert sorted(found) == words
    (intercept,) = {r["intercept"] for r in model.collect()}
    x = np.array([[w in (text or "").split() for w in words] for _, text in texts], float)
    y = np.array([label for label, _ in texts], float)
    loss = _loss(x, y, np.array([found[w] for w in words]), intercept, 0.001)
    assert loss <= 1.001 * _least_loss(x, y, 0.001)

    scores = {r["id"]: r for r in score_with_logistic_model(messages, model).collect()}
    assert len(scores) == len(rows)
    assert scores[300]["predicted_label"] == 1 and scores[304]["predicted_label"] == 0
    z = found["win"] + intercept
    assert np.isclose(scores[301]["is_spam_prob"], 1 / (1 + np.exp(-z)))


def test_few_slopes_reach_the_driver(spark, monkeypatch):
    """Training takes few steps although words are of very different frequency and occur together."""
    rng, steps = random.Random(3), []
    texts = [(i % 2, f"the w{rng.randint(0, 400)} " + ("win prize" if i % 2 else "see you") + " now" * (i % 5 == 0)) for i in range(2000)]
    messages = spark.createDataFrame([(None, 1, y, text) for y, text in texts], COLUMNS)  # ids don't matter
    sums = logistic._sums
    monkeypatch.setattr(logistic, "_sums", lambda *args, **kwargs: steps.append(1) or sums(*args, **kwargs))
    weights = {r["word"]: r["weight"] for r in train_logistic_model(messages).collect()}
    assert weights["win"] > 1 and weights["see"] < -1 and np.isclose(weights["win"], weights["prize"])
    assert 2 < len(steps) < 30


def test_both_labels_are_needed(spark):
    for rows in ([], [(1, 1, 0, "a b")], [(1, 1, 0, ""), (2, 1, 1, None)]):
        assert train_logistic_model(spark.createDataFrame(rows, COLUMNS)).count() == 0
