"""Cross-parsing against a direct search for longest matches, and accuracy on unseen texts."""

import os
import random

from pyspark.sql import functions as F

from starmart.llm.language import CrossParser, fold, identify_languages, learn_references, letters_only


def phrases(text, reference):
    n, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in reference:
            size += 1
        at, n = at + size, n + 1
    return n


def test_phrase_counts():
    rng = random.Random(4)
    made = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    references = (("x", made("abc é", 300)), ("y", made("bcd ", 200)))
    parser = CrossParser(references)
    batch = [made("abcdé zß", n) for n in (1, 2, 30, 500)] + ["", "ÀÉ!"]
    plain = [letters_only(t) for t in batch]
    text_of = lambda points: "".join(map(chr, points))
    got = parser.phrases(plain)
    for i, points in enumerate(plain):
        for k, (_, reference) in enumerate(references):
            assert got[i, k] == phrases(text_of(points), text_of(letters_only(reference))), batch[i]


def test_unseen_texts(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    out = identify_languages(docs, learn_references(docs.where(fold("doc_id", 5) != 0)))
    held_out = out.join(docs.where(fold("doc_id", 5) == 0), "doc_id").where("n_chars > 100")
    assert held_out.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_tiny_references_win_nothing(spark, sf_mid):
    # The labels xx, yy and zz and their texts are made up for the test.
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, "", "xx"), (-2, "12 34", "yy"), (-3, "ea ae", "zz")], docs.schema)
    out = identify_languages(docs.where("length(text) > 100"), learn_references(docs.union(odd)))
    assert out.where("lang_pred in ('xx', 'yy', 'zz')").isEmpty()


def test_reference_holds_whole_texts_of_many_documents(spark):
    # Made-up texts: one is much longer than the others.
    rows = [(i, chr(0x4E00 + i) * (50_000 if i == 7 else 900), "zh") for i in range(100)] + [(100, "long " * 9000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    (_, english), (_, chinese) = learn_references(docs)
    found = chinese.split(" ")
    assert english == "long " * 9000
    assert len(found) == 22 and set(found) < {text for _, text, _ in rows} and "\u4e07" not in chinese


def test_many_letters_need_little_memory():
    # Made-up languages, one of them with 2,500 different letters.
    rng = random.Random(2)
    made = lambda first, letters: "".join(chr(first + int(letters * rng.random() ** 3)) for _ in range(20_000))
    references = [("zh", made(0x4E00, 2500))] + [(f"l{k}", made(0x561 + k, 30)) for k in range(9)]
    parser = CrossParser(tuple(references))
    arrays = [a for r in parser.references for a in vars(r).values()]
    assert sum(a.nbytes for a in arrays) < 100 << 20
    assert parser.predict([references[0][1][500:700], references[3][1][500:700]])[0] == ["zh", "l2"]


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !?", None), (4, "the words", "en"), (4, "the words", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs, learn_references(docs)).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert {r.lang_pred for r in identify_languages(docs, learn_references(docs.limit(0))).collect()} == {"und"}
