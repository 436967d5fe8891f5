"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pytest

from starmart.llm import jaccard
from starmart.llm.components import connected_components
from starmart.llm.jaccard import near_duplicates


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", lowered)
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        out.append((doc_id, len(sets[i]), min(rows[j][0] for j in range(len(rows)) if find(j) == find(i))))
    return sorted(out)


def edited_texts(seed):
    """Made-up texts: copies with few or many edits, short texts and blanks."""
    rng = random.Random(seed)
    out = [None, "", " \n", "One", "one", "one two", "ONE two", "one two three", "É é", "É é x"]
    line = "all rights reserved by the people who wrote these words for you".split()
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([8, 40, 120]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(9)}"
            out.append(" ".join(copy + line * rng.choice([0, 1])))
    rng.shuffle(out)
    return list(enumerate(out, 100))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_all_links_are_found(spark, size, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 4)
    rows = edited_texts(size) + [(5, "one two three"), (5, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, near_duplicates(docs, size, percent).collect())) == brute_force(rows, size, percent)


@pytest.mark.parametrize("blocks", [1, 3])
def test_links_between_parts_of_a_family(spark, blocks, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(jaccard, "TASK_BLOCKS", blocks)
    rows = edited_texts(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, near_duplicates(docs, 3, 90).collect())) == brute_force(rows, 3, 90)


def test_sets_of_a_large_family_are_sent_few_times(spark):
    placed = spark.range(30_000).selectExpr("id * 7919 set_id", "200L n", "1L family")
    assert jaccard._part_pairs(placed).count() <= 2 * 30_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n string, set_id string")
    assert near_duplicates(docs).collect() == []


def test_components_of_a_long_path(spark):
    # Node names are spread as hashes would be.
    name = [(i * 7919) % 1009 for i in range(300)]
    edges = [(name[i], name[i + 1]) for i in range(299) if i != 150] + [(name[3], name[3])]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[n] for n in name[:151]}) == len({found[n] for n in name[151:]}) == 1
    assert found[name[0]] != found[name[299]]
