"""Names with mistakes against a comparison with every listed name."""

from __future__ import annotations

import random

from starmart.operators.names import match_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    listed = ["Alma", "ALMA ", "Elma", "Bo", "", "Çelik Öz", "North Tem", "South Tem", None] + [
        "".join(rng.choice("abc") for _ in range(rng.randrange(1, 7))) for _ in range(30)]
    written = ["alma", "\talna", "Almaaa", "b", "x", "", "celik oz", "çelik ö", "nort em", "orth tem", "a" * 5000, None, "alma"]
    for _ in range(150):
        name = list(rng.choice(listed) or "")
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "a", "B", "é"])
        written.append("".join(name))

    plain = {}
    for name in filter(lambda n: n is not None, listed):
        plain.setdefault(name.strip().lower(), []).append(name)
    want = []
    for name in {w for w in written if w is not None}:
        near = {k: distance(name.strip().lower(), k) for k in plain} if len(name) < 100 else {"": 99}
        least = min(near.values())
        best = [k for k, d in near.items() if d == least] if least <= 2 else []
        want.append((name, written.count(name), min(plain[best[0]]) if len(best) == 1 else None, least if best else None, len(best)))
    got = match_names(
        spark.createDataFrame([(w,) for w in written], "w string"), "w",
        spark.createDataFrame([(n,) for n in listed], "name string"), "name").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
