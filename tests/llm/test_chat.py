"""Repairs against all possible ones. The conversations are made up for the test."""

import itertools
import random

from starmart.llm.chat import BEGIN, COST, FAR, format_conversations


def cheapest(roles):
    ids = [("system", "user", "assistant").index(r) if r in ("system", "user", "assistant") else 3 for r in roles]
    best = FAR
    for path in itertools.product(range(3), repeat=len(ids)):
        best = min(best, sum(int(COST[r, a, b]) for r, a, b in zip(ids, (BEGIN, *path), path)))
    return best


def test_cheapest_repairs(spark):
    rng = random.Random(8)
    made = {c: [rng.choice(["user", "assistant", "assistant", "system", "tool", None]) for _ in range(rng.randint(1, 7))] for c in range(40)}
    made[100] = ["user", "assistant"] * 300 + ["assistant"]
    rows = [(c, t, role, f"{c}.{t}", 1) for c, roles in made.items() for t, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = {}
    for r in sorted(format_conversations(turns).collect(), key=lambda r: (r.conv_id, r.turn)):
        got.setdefault(r.conv_id, []).append(r)
    assert {c: len(r) for c, r in got.items()} == {c: len(r) for c, r in made.items()}
    for conv, rows in got.items():
        whole = "".join(r.rendered for r in rows)
        order = [m.split("|>")[0] for m in whole.split("<|")[1:] if not m.startswith("end")]
        assert whole.count("<|end|>\n") == len(order) and whole.endswith("<|end|>\n")
        order = order[1:] if order[0] == "system" else order
        assert order == [("user", "assistant")[i % 2] for i in range(len(order))]
        assert all(f"{conv}.{r.turn}" in r.rendered for r in rows)
        assert sum(r.cost for r in rows) == (2 if conv == 100 else cheapest(made[conv]))


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "x"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert format_conversations(turns).count() == 4
    assert format_conversations(turns.limit(0)).collect() == []
