"""Ranked search against scoring every document, and the grid's cells against a plain one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import ranking, treap
from starmart.llm.ranking import build_index, search
from starmart.llm.treap import Treap, build


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def brute_force(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = 0
            for t in set(terms(text)) & set(c):
                held = sum(t in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
                score += weight * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item_id, rank, s[2], -s[0]) for rank, s in enumerate(scores[:k], 1)]
    return sorted(out, key=str)


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(200)] + ["É", "é", "日本", "X-y", "x_y", "Z9", "\x7f", "..."]
    return [" ".join(words[int(rng.random() ** 2 * len(words))] for _ in range(rng.choice([0, 1, 5, 40]))) for _ in range(n)]


@pytest.mark.parametrize("grid, portion", [(7, 3), (4096, 1000)])
def test_best_documents(spark, monkeypatch, grid, portion):
    monkeypatch.setattr(ranking, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(ranking, "PASS_ITEMS", portion)
    monkeypatch.setattr(treap, "BEAM", 4)
    found = [None, "", "the THE the"] + made_up_texts(90, 1)
    docs = [(i * 37 % 101, t) for i, t in enumerate(found)] + [(None, found[9]), (5, found[9]), (5, found[9])]
    items = list(enumerate([None, "...", "the", "unknown", "w1 w1 W1 é", *made_up_texts(6, 2)])) + [(4, "w1"), (None, "w2")]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, ids string, terms int")
    index = build_index(rows.repartition(3))
    got = search(index, spark.createDataFrame(items, "item_id long, text string"), k=10).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(docs), items).collect() == []
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search(build_index(some), items.limit(0)).collect() == []


@pytest.mark.parametrize("rows, columns, n", [(1, 1, 1), (300, 20, 500), (9, 700, 900), (64, 64, 4000)])
def test_grid_finds_the_best_columns(rows, columns, n):
    rng = np.random.default_rng(n)
    plain = np.zeros((rows, columns), np.int64)
    plain[rng.integers(rows, size=n), rng.integers(columns, size=n)] = rng.integers(1, 1000, n)
    r, c = np.nonzero(plain)
    grid = Treap.load(*build(r, c, plain[r, c]))
    for _ in range(5):
        chosen = np.unique(rng.integers(rows, size=6))
        weights = rng.integers(1, 50, len(chosen))
        sums = weights @ plain[chosen]
        found, scores = grid.best_columns(chosen, weights, 5, 1)
        assert (sums[found] == scores).all()
        assert sorted(scores)[-5:] == sorted(sums[sums > 0])[-5:]
