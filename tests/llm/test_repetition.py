"""The quality rules against a direct reading of their definitions."""

import random
import re
from collections import Counter

import pytest

from starmart.llm.repetition import keep_good_texts, quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(text, min_repeat=8):
    words = WORD.findall(text or "")
    n = len(words)
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]

    def windows(size):
        return [tuple(words[i : i + size]) for i in range(n - size + 1)]

    def covered(size):
        found = windows(size)
        counts = Counter(found)
        return len({i + k for i, w in enumerate(found) if counts[w] > 1 for k in range(size)})

    longest = 0
    if covered(min_repeat):
        longest = max(k for k in range(min_repeat, n) if len(set(windows(k))) < n - k + 1)
    return {
        "n_words": n,
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": covered(3),
        "repeat_share": covered(min_repeat) / max(n, 1),
        "longest_repeat": longest,
    }


def made_texts():
    """Texts made up for the test, from clean to heavily repetitive."""
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(30))
    out = [None, "", " \n\t ", "one", "é ü x \n é ü x\n\nA\r\nA", "a " * 200, "#*$%&|<> " * 3, "x" * 5000]
    out += [passage, f"{passage} middle {passage}", f"{passage}\n{passage}\n{passage} end"]
    for size in (3, 30, 300):
        for _ in range(12):
            out.append("".join(rng.choice("ab ü\n") * rng.randint(1, 2) for _ in range(size)))
            out.append(" ".join(rng.choice(["the", "of", "ñu", "z"]) for _ in range(size)))
    return out


def test_counts_match_definition(spark):
    made = made_texts()
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.asDict() for r in quality_rules(docs).collect()}
    assert len(got) == len(made)
    for i, text in enumerate(made):
        want = expected(text)
        assert {k: got[i][k] for k in want} == pytest.approx(want), text
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert got[i]["base_failed"] == failed
        assert not (failed and got[i]["kept"])


def test_verdicts(spark):
    # Word lists made up for the test.
    clean = " ".join(f"w{i}" for i in range(400))
    quoted = clean + " " + " ".join(f"w{i}" for i in range(20))
    doubled = " ".join(f"w{i}" for i in range(90)) + " x " + " ".join(f"w{i}" for i in range(30, 60))
    docs = spark.createDataFrame([(1, clean), (2, quoted), (3, doubled), (3, doubled)], "doc_id long, text string")
    got = sorted((r.doc_id, r.kept) for r in quality_rules(docs).collect())
    assert got == [(1, True), (2, True), (3, False), (3, False)]
    assert sorted(keep_good_texts(docs).collect()) == [(1, clean), (2, quoted)]


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "kept string, text string, n_words string, doc_id int")
    assert quality_rules(docs).collect() == []
    assert keep_good_texts(docs).collect() == []
