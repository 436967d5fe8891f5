"""The corpus pipeline, stage by stage, on made-up documents."""

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def made_docs(spark):
    # Texts and the credential are made up for the test.
    def prose(seed, n=120):
        return " ".join(f"w{(seed * 7919 + i * i) % 4001}" for i in range(n))

    rows = [(i, prose(i), "en" if i % 4 else "de", f"s{i % 3}", 0) for i in range(40)]
    rows += [(100, prose(1) + " more", "en", "s1", 0), (101, "too short", "en", "s1", 0), (102, None, None, None, None)]
    rows += [(103, prose(50) + " password = hunter2hunter2", "en", "s1", 0), (104, "again " * 200, "en", "s0", 0)]
    rows += [rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_each_stage_takes_effect(spark):
    docs = made_docs(spark)
    good = pipeline.reject_poor_texts(spark, docs, "")
    assert {r.doc_id for r in good.collect()} == {*range(40), 100, 103}
    single = pipeline.drop_near_duplicates(spark, good, "")
    assert sorted(r.doc_id for r in single.collect()) == [*range(40), 103]
    clean = pipeline.blank_out_secrets(spark, single, "")
    changed = clean.where(F.col("text").contains("[SECRET]")).collect()
    assert [r.doc_id for r in changed] == [103] and changed[0].n_chars == len(changed[0].text)
    sample = pipeline.sample_mixture(spark, clean, "")
    # Documents can repeat; the texts are equally long, so the rows show that the token budget is met.
    assert {r.doc_id for r in sample.collect()} <= {r.doc_id for r in clean.collect()}
    assert 36 <= sample.count() <= 46
    for stage in (good, single, clean, sample):
        assert stage.dtypes == docs.dtypes
    assert pipeline.encode_documents(spark, sample, "").count() == sample.count()


def test_texts_with_shared_or_missing_ids_are_judged_by_their_texts(spark):
    # Made-up texts: each letter is a text of its own, a trailing word makes a near copy.
    def text(letter, more=""):
        return " ".join(f"{letter}{i}" for i in range(80)) + more

    rows = [(7, text("a")), (7, text("b")), (3, text("a", " end")), (None, text("b", " end")), (None, text("c")), (None, text("c")),
            (8, text("d")), (8, text("d")), (9, None), (10, None), (11, ""), (11, text("e")), (11, text("e", " end"))]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.drop_near_duplicates(spark, docs.repartition(3), "").select("doc_id", "text").collect()
    found = sorted(((r.doc_id, (r.text or "none")[:1]) for r in kept), key=str)
    assert found == sorted([(3, "a"), (7, "b"), (None, "c"), (8, "d"), (9, "n"), (10, "n"), (11, "n"), (11, "e")], key=str)


def test_empty_table(spark, tmp_path):
    made_docs(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert pipeline.run(spark, str(tmp_path)).collect() == []
