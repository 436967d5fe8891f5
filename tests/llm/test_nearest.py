"""Top-k search against all scores."""

import math

import numpy as np

from starmart.llm import nearest


def test_equal_to_all_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(400, 40)) * np.linspace(2, 0.05, 40)).round(1)
    made[50:60] = made[40]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(0, made[0].tolist())]
    rows += [(500, None), (520, [math.nan] * 40), (540, [math.inf] + [0.0] * 39), (560, [None] * 40), (None, [1.0] * 40)]
    rows += [(580, [1.0, 2.0]), (581, [1.0, -1.0]), (600, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = {}
    for r in nearest.top_matches(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * made).astype(int)
    want = {}
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        want[q] = [(int(i), int(scores[i])) for i in sorted(set(range(400)) - {q}, key=lambda i: (-scores[i], i))[:20]]
    want[580] = [(581, 64 * 64 - 2 * 64 * 64)]
    assert got == want
    assert nearest.top_matches(table.limit(0), "vec_id % 20 = 0").collect() == []
