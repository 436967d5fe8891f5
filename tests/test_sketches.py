"""Approximate summaries against exact answers, and the exact-size sample."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from helpers import assert_same_rows
from starmart.operators.sampling import stratified_sample
from starmart.plans import jobs, model


def exact_quantile(values, q):
    """Smallest value with at least q of the values at or below it."""
    s = sorted(values)
    return s[max(0, math.ceil(q * len(s)) - 1)]


def test_approx_distinct_within_five_percent(spark, sf_mid):
    est = {(r.year, r.month): r.travellers_estimate
           for r in jobs.approx_distinct_travellers_by_month(spark, sf_mid).collect()}
    raw = jobs.arrivals(spark, sf_mid)
    exact = {(int(r[0]), int(r[1])): r[2] for r in raw.groupBy("i94yr", "i94mon")
             .agg(F.count_distinct("admnum")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_age_quantiles_within_rank_bounds(spark, sf_mid):
    got = {r.ctry_of_res_code: r for r in jobs.approx_age_quantiles_by_country(spark, sf_mid).collect()}
    ages = {}
    for r in jobs.fact(spark, sf_mid).where(F.col("age").isNotNull()).select("ctry_of_res_code", "age").collect():
        ages.setdefault(r[0], []).append(r[1])
    assert got.keys() == ages.keys()
    for k, vals in ages.items():
        row = got[k]
        assert row.rows == len(vals)
        for q, v in ((0.5, row.median_age), (0.9, row.p90_age)):
            lo, hi = exact_quantile(vals, max(q - 0.01, 0)), exact_quantile(vals, min(q + 0.01, 1))
            assert lo <= v <= hi and v in vals


def test_median_stay_within_rank_bounds(spark, sf_mid):
    got = {r.visa_type: r for r in jobs.approx_median_stay_by_visa_type(spark, sf_mid).collect()}
    f = jobs.fact(spark, sf_mid)
    stays = {}
    for r in f.where(F.col("depart_dt") >= F.col("arrvl_dt")).select(
            "visa_type", F.datediff("depart_dt", "arrvl_dt")).collect():
        stays.setdefault(r[0], []).append(r[1])
    for k, vals in stays.items():
        lo, hi = exact_quantile(vals, 0.49), exact_quantile(vals, 0.51)
        assert got[k].stays == len(vals) and lo <= got[k].median_stay_days <= hi


def test_heavy_hitters_bounds(spark, sf_mid):
    got = {r.airline: r.arrivals_estimate for r in jobs.heavy_hitter_airlines(spark, sf_mid).collect()}
    counts = {r[0]: r[1] for r in jobs.fact(spark, sf_mid).where(F.col("airline").isNotNull())
              .groupBy("airline").count().collect()}
    total = sum(counts.values())
    for a, n in counts.items():
        if n / total >= 0.011:
            assert a in got and abs(got[a] - n) <= 0.01 * n
        if n / total < 0.009:
            assert a not in got


def test_stratified_sample_exact_sizes_and_subset(spark, sf_small):
    fact = jobs.fact(spark, sf_small)
    sizes = {(r.year, r.month): r["count"] for r in fact.groupBy("year", "month").count().collect()}
    sample = stratified_sample(fact, ["year", "month"], 0.01, seed=11)
    got = {(r.year, r.month): r["count"] for r in sample.groupBy("year", "month").count().collect()}
    assert got == {k: math.ceil(n / 100) for k, n in sizes.items()}
    # Every sampled row occurs in the fact at least as often as in the sample.
    cols = list(model.FACT_COLUMNS)
    s = sample.groupBy(*cols).count().withColumnRenamed("count", "ns")
    f = fact.groupBy(*cols).count().withColumnRenamed("count", "nf")
    joined = s.join(f, [s[c].eqNullSafe(f[c]) for c in cols], "left")
    assert joined.where(F.col("nf").isNull() | (F.col("nf") < F.col("ns"))).count() == 0
    # A seed gives the same rows.
    again = stratified_sample(fact, ["year", "month"], 0.01, seed=11)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_stratified_sample_large_fraction(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), "id")
    sample = stratified_sample(df, ["g"], 0.5, seed=3)
    got = {r.g: r["count"] for r in sample.groupBy("g").count().collect()}
    assert got == {0: 167, 1: 167, 2: 167}   # ceil of half of 334, 333 and 333 rows
    assert sample.select("id").distinct().count() == 501


def test_seeded_sample_is_the_same_for_any_file_split(spark, sf_mid):
    expected = jobs.sample_fact_by_month(spark, sf_mid, seed=5).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert_same_rows(jobs.sample_fact_by_month(spark, sf_mid, seed=5).collect(), expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
