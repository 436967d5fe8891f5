"""Personal data against plain patterns. All numbers and addresses are made up for the test."""

import hashlib
import random
import re

from starmart.llm.personal import find_personal_data, luhn, pattern_spans

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                kind != 1 or all(int(p) <= 255 for p in m[0].split(".")),
                13 <= len(digits) <= 19 and luhn(digits),
                9 <= len(digits) <= 15,
            )[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_patterns():
    rng = random.Random(6)
    pieces = ["a@b.c", "@", "x.y", "+1", " ", "-", "(", ")", ".", "4111111111111111", "1.2.3.4", "255", "256", "é", "9", "0", "\n", "k"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plain(text), text
    assert pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_repeats_take_the_label(spark):
    rows = [
        (1, "Call +1 (132) 555-1352 or, inside the country, 132 555 1352."),
        (2, "Order 132 555 1352 has shipped."),
        (3, "Mail é a.b@mail.example.com"), (4, None), (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert got[1].spans == "phone:5:22,phone:47:59" and got[1].n_phone == 1
    assert got[1].base_sha256 == hashlib.sha256(b"phone:5:22").hexdigest()
    assert got[2].spans == "" and got[3].spans == "email:7:27" and got[4].spans == ""
    assert find_personal_data(docs.limit(0)).collect() == []
