"""Raking meets its targets, and samples follow the calibrated weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import REST, margin_targets, mix, rake, repeat_sampled


def test_rake_meets_all_margins(spark):
    rng = np.random.default_rng(1)
    weights = rng.random((4, 3, 2))
    weights[0, 1] = 0
    weights /= weights.sum()
    goals = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.3, 0.2]), np.array([0.6, 0.4])]
    rows = [(*map(int, at), float(w), *(float(g[i]) for g, i in zip(goals, at))) for at, w in np.ndenumerate(weights)]
    cells = spark.createDataFrame(rows, "a int, b int, c int, share double, a_target double, b_target double, c_target double")
    fitted = np.zeros(weights.shape)
    for r in rake(cells, ["a", "b", "c"], {"a", "c"}).collect():
        fitted[r.a, r.b, r.c] = r.share * r.weight
    for axis, goal in enumerate(goals):
        assert fitted.sum(axis=tuple({0, 1, 2} - {axis})) == pytest.approx(goal, abs=1e-7)


def test_tempered_shares(spark):
    def tempered(shares, power, most):
        cells = spark.createDataFrame([(str(i), s) for i, s in enumerate(shares)], "lang string, share double")
        return [r.lang_target for r in margin_targets(cells, "lang", None, power, most)[0].orderBy("lang").collect()]

    assert tempered([0.9, 0.1], 1.0, 0.5) == pytest.approx([0.5, 0.5])
    assert tempered([0.6, 0.3, 0.1], 1.0, 0.4) == pytest.approx([0.4, 0.4, 0.2])


def test_every_small_source_has_its_own_target(spark):
    # Made-up documents: 60 sources, each with less than a fiftieth of the words except the first.
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("en").alias("lang"),
        F.concat(F.lit("s"), F.when(F.col("id") < 2000, 0).otherwise(F.floor(F.sqrt(F.col("id") - 2000)))).alias("source"),
    )
    held = {r.source: (r.n / 6000, r.w / 6000) for r in mix(docs).groupBy("source").agg(F.count("*").alias("n"), F.sum("mix_weight").alias("w")).collect()}
    whole = sum(n**0.85 for n, _ in held.values())
    assert len(held) > 60 and held["s0"][1] < held["s0"][0]
    for n, weighed in held.values():
        assert weighed == pytest.approx(n**0.85 / whole, rel=1e-6)


def made_docs(spark, n=6000):
    # Made-up documents: one source holds a third of them.
    return spark.range(n).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.sequence(F.lit(0), F.col("id") % 7 + 3)).alias("text"),
        F.when(F.col("id") % 10 < 7, "en").when(F.col("id") % 10 == 7, "de").alias("lang"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("source"),
    )


def test_sample_follows_targets(spark):
    targets = {"source": {"big": 0.2, REST: 0.8}, "lang": {"en": 0.5, "de": 0.25, "(none)": 0.25}}
    out = mix(made_docs(spark), targets=targets)
    weighed = {r["lang"]: r["w"] for r in out.groupBy("lang").agg(F.sum(F.expr("mix_tokens * mix_weight")).alias("w")).collect()}
    total = sum(weighed.values())
    assert {k: v / total for k, v in weighed.items()} == pytest.approx({"en": 0.5, "de": 0.25, None: 0.25})
    taken = repeat_sampled(out)
    tokens = taken.agg(F.sum("mix_tokens")).first()[0]
    assert taken.where("source = 'big'").agg(F.sum("mix_tokens")).first()[0] / tokens == pytest.approx(0.2, abs=0.03)
    again = repeat_sampled(mix(made_docs(spark).repartition(5), targets=targets))
    assert taken.exceptAll(again).isEmpty() and again.exceptAll(taken).isEmpty()


def test_rare_value_leaves_the_rest_in(spark):
    # Made-up documents: one of 6000 has no language.
    docs = made_docs(spark).withColumn("lang", F.when(F.col("doc_id") > 0, F.lit("en")))
    total = mix(docs).agg(F.sum("mix_tokens")).first()[0]
    for budget in (None, total / 4):
        tokens = repeat_sampled(mix(docs, budget=budget)).agg(F.sum("mix_tokens")).first()[0]
        assert tokens == pytest.approx(budget or total, rel=0.05)


def test_odd_rows(spark):
    rows = [(None, None, None, None, 1), (1, "", "en", "a", 2), (1, "", "en", "a", 2), (2, "x | y", "en", "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")
    assert mix(docs).count() == 4
    assert mix(docs.limit(0)).collect() == []
    assert mix(docs.where("doc_id = 1")).count() == 2
