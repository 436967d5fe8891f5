"""The language model: gradients, normalisation, whole-text scores and the counted baseline."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from starmart.llm import recurrent
from starmart.llm.language import fold
from starmart.llm.recurrent import GatedModel, score_documents, words_of


def small_model():
    rng = np.random.default_rng(3)
    model = GatedModel(rng.random(recurrent.CLASSES * recurrent.PER_CLASS) + 0.1, rng.random(recurrent.REST_CLASSES) + 0.1)
    model.weights = {k: v.astype(np.float64) + rng.normal(size=v.shape) * 0.1 for k, v in model.weights.items()}
    return model, rng


def test_gradients_match_differences():
    model, rng = small_model()
    read, target = rng.integers(0, 4128, (5, 3)), rng.integers(0, 4128, (5, 3))

    def loss(slopes=None):
        state, kept, states = np.zeros((3, recurrent.HIDDEN)), [], []
        for row in read:
            after = model.step(row, state)
            kept.append((row, state, *after[1:]))
            state = after[0]
            states.append(state)
        found, back = model.log_probability(np.concatenate(states), target.ravel(), slopes)
        if slopes is not None:
            held, of_input = model._backward(kept, back.reshape(5, 3, -1), slopes)
            slopes["input"][held] = of_input
        return -found.sum()

    slopes = {k: np.zeros_like(v) for k, v in model.weights.items()}
    loss(slopes)
    for name, slope in slopes.items():
        for at in np.argsort(-np.abs(slope), axis=None)[:3]:
            place = np.unravel_index(at, slope.shape)
            model.weights[name][place] += 1e-5
            high = loss()
            model.weights[name][place] -= 2e-5
            low = loss()
            model.weights[name][place] += 1e-5
            assert slope[place] == pytest.approx((high - low) / 2e-5, rel=1e-4)


def test_probabilities_sum_to_one_and_windows_carry_state():
    model, rng = small_model()
    state = rng.normal(size=(1, recurrent.HIDDEN))
    found, _ = model.log_probability(np.repeat(state, 4128, axis=0), np.arange(4128))
    assert np.exp(found).sum() == pytest.approx(1)
    texts = [rng.integers(0, 4128, n) for n in (1, 40, 7, 40, 100)]
    assert model.score(texts, window=3, together=2) == pytest.approx(model.score(texts, window=200), rel=1e-4)


def test_baseline_and_unseen_texts(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(recurrent, "HELD_WORDS", 6000)
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    rows = docs.withColumn("held_out", fold("doc_id", 10) == 0).select("doc_id", "text", "held_out").collect()
    counts = Counter(w for r in rows if not r.held_out for w in words_of(r.text))
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_documents(docs, fold("doc_id", 10) != 0).collect()}
    assert len(got) == len(rows)
    gain = 0
    for r in rows:
        words, row = words_of(r.text), got[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base)
        gain += (row.score - row.base_score) * r.held_out
    assert gain > 0


def test_every_training_text_is_fitted(spark, monkeypatch):
    # Made-up texts: far more documents than one task fits at once, and one that is longer than all others.
    monkeypatch.setattr(recurrent, "FIT_WORDS", 500)
    texts = [(i, "b a " * (i % 5 + 1)) for i in range(3000)] + [(3000, "a b " * 5000), (3001, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    mass = np.full(recurrent.CLASSES * recurrent.PER_CLASS, 0.1)
    model = GatedModel(mass, np.full(recurrent.REST_CLASSES, 0.1))
    place = spark.sparkContext.broadcast({recurrent.END: 0, b"a": 1, b"b": 2})
    symbols = [np.array([1, 2] * 20 + [0])]
    before = model.score(symbols)[0]
    assert recurrent.fit_to_all(model, docs, place, np.array([0, 1, 2, 0])) == sum(len(words_of(t)) for _, t in texts)
    assert model.score(symbols)[0] > before


def test_scores_equal_a_word_by_word_evaluation(spark, monkeypatch):
    # The weights are drawn anew, so that every part of the model counts; the texts are made up.
    words = [f"w{i}" for i in range(9)] + ["é", "X"]
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(words, n)) for n in (0, 1, 5, 40)] + ["new w1 newer"]
    drawn = {}

    def draw(model, learn, place, symbol_of):
        model.weights = {k: v + (0.3 * rng.normal(size=v.shape)).astype(v.dtype) for k, v in model.weights.items()}
        drawn.update(w=model.weights, place=place.value, symbol_of=symbol_of)

    monkeypatch.setattr(recurrent, "fit_to_all", draw)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_documents(docs, fold("doc_id", 1) == 0).collect()}
    w, size, own = drawn["w"], recurrent.HIDDEN, recurrent.CLASSES * recurrent.PER_CLASS
    counts = Counter(x for text in texts for x in words_of(text))

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def share(scores, at):
        return math.log10(np.exp(scores[at]) / np.exp(scores).sum())

    for i, text in enumerate(texts):
        state, last, total = np.zeros(size), 0, 0.0
        for word in words_of(text):
            gates, carried = w["input"][last], state @ w["state"]
            update, reset = sigmoid(gates[:size] + carried[:size]), sigmoid(gates[size : 2 * size] + carried[size : 2 * size])
            fresh = np.tanh(gates[2 * size :] + reset * carried[2 * size :])
            state = update * state + (1 - update) * fresh
            last = drawn["symbol_of"][drawn["place"][word]]
            assert last < own and counts[word]
            group, place = divmod(last, recurrent.PER_CLASS)
            total += share(state @ w["class"] + w["class_bias"], group) + share(state @ w["word"][group] + w["word_bias"][group], place)
        assert got[i] == pytest.approx(total, rel=1e-4)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "a b"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert score_documents(docs, fold("doc_id", 10) >= 0).count() == 4
    assert score_documents(docs.limit(0), fold("doc_id", 10) != 0).collect() == []
