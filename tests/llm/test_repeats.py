"""Removed passages against a comparison of all of them."""

import random
import re

import pytest

from starmart.llm import repeats
from starmart.llm.repeats import remove_repeats


def brute_force(rows, length):
    words = [re.findall("[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    ids = [2**63 if doc_id is None else doc_id for doc_id, _ in rows]
    first = {}
    for doc_id, w in zip(ids, words):
        for i in range(len(w) - length + 1):
            passage = tuple(w[i : i + length])
            first[passage] = min(first.get(passage, doc_id), doc_id)
    out = []
    for (doc_id, _), rank, w in zip(rows, ids, words):
        gone = {
            i + k for i in range(len(w) - length + 1) if first[tuple(w[i : i + length])] < rank for k in range(length)
        }
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def texts_with_passages(seed):
    """Made-up texts that share long and short passages, among blanks and odd characters."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["é", "É", " ", "日本", "W1"]
    shared = [[rng.choice(words) for _ in range(rng.choice([4, 5, 6, 9, 30]))] for _ in range(8)]
    out = [None, "", " \n\t", "one", "\x0bone  two\r"]
    for _ in range(40):
        text = []
        for _ in range(rng.randrange(5)):
            text += [rng.choice(words) for _ in range(rng.randrange(12))]
            text += rng.choice(shared)
        out.append("".join(w + rng.choice([" ", "  ", "\n", "\t "]) for w in text))
    return out + ["a " * 50, "a " * 7, "a a b " * 9]


@pytest.mark.parametrize("length, chunk_bytes", [(5, 300), (5, 10**6), (2, 2000), (13, 1000)])
def test_every_repeat_is_removed(spark, monkeypatch, length, chunk_bytes):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 200)
    found = texts_with_passages(length)
    ids = list(range(len(found)))
    random.Random(1).shuffle(ids)
    rows = list(zip(ids, found)) + [(None, found[9]), (None, found[9]), (3, found[12]), (3, found[12])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, chunk int")
    got = sorted((tuple(r) for r in remove_repeats(docs.repartition(3), length).collect()), key=str)
    assert got == brute_force(rows, length)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_very_long_text_keeps_all_but_the_copied_part(spark):
    long = " ".join(f"n{i}" for i in range(300_000))
    copied = " ".join(f"n{i}" for i in range(1000, 1040))
    docs = spark.createDataFrame([(1, copied), (2, long)], "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert (found[1].n_removed, found[2].n_words, found[2].n_removed) == (0, 300_000, 40)
    assert found[2].text == long.replace(copied + " ", "")
