"""Exact-size stratified random sampling.

``stratified_sample`` returns exactly ``ceil(n * fraction)`` rows of each
stratum of ``n`` rows, drawn uniformly without replacement: each row gets a
uniform random number and a stratum keeps its rows with the smallest numbers.

Finding the k smallest numbers of a stratum never sorts a stratum in one
task. A cheap count per stratum fixes a threshold that keeps k rows plus a
ten-standard-deviation margin; only those candidates are stored (about
``fraction`` of the data). The candidates' numbers are then counted in fine
buckets per stratum, a running count over the (bounded) buckets finds the
bucket where the k-th number falls, and only that one bucket is ranked row
by row. A stratum whose candidates fall short is redrawn with every row as
a candidate, so the size is always exact.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.storage import checkpoint_df

_BUCKETS = 4096


def _threshold(n: int, k: int) -> float:
    if n <= 0 or k >= n:
        return 1.0
    return min(1.0, (k + 10.0 * math.sqrt(k) + 10.0) / n)


def _uniform(seed: int, row_id: list[str] | None) -> Column:
    """A number in [0, 1) for each row: from its id where there is one, else by position."""
    if not row_id:
        return F.rand(seed)
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_id), 11) / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, strata: list[str], fraction: float = 0.01, seed: int | None = None,
                      row_id: list[str] | None = None) -> DataFrame:
    """``ceil(n * fraction)`` rows of each stratum of ``n`` rows.

    ``row_id`` names columns that identify a row and are left out of the
    result. With them, a seed gives the same rows however the files are split.
    """
    spark = df.sparkSession
    if seed is None:
        seed = random.randrange(1 << 31)
    cols = [c for c in df.columns if c not in (row_id or [])]

    # Stratum sizes: one row per stratum, so the list is as small as the strata.
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n")).collect()
    plan = {}
    for r in sizes:
        key = tuple(r[s] for s in strata)
        n = r["_n"]
        k = math.ceil(n * fraction)
        plan[key] = (n, k, _threshold(n, k))

    attempt = 0
    while True:
        rows = [(*key, k, t) for key, (n, k, t) in plan.items()]
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        schema = ", ".join(f"`{s}` {types[s]}" for s in strata) + ", _k bigint, _t double"
        plan_df = spark.createDataFrame(rows, schema)
        cond = None
        for s in strata:
            e = df[s].eqNullSafe(plan_df[s])
            cond = e if cond is None else cond & e
        # The plan holds one row per stratum; its size was counted above.
        plan_side = F.broadcast(plan_df) if len(rows) <= 100_000 else plan_df
        drawn = df.withColumn("_u", _uniform(seed + attempt, row_id))
        cand = drawn.join(plan_side, cond, "inner").where(F.col("_u") <= F.col("_t")).select(
            *[drawn[c] for c in cols], drawn["_u"], *[plan_df[s].alias(f"_s_{s}") for s in strata], "_k", "_t"
        )
        cand = checkpoint_df(cand.withColumn("_b", F.least(F.floor(F.col("_u") / F.col("_t") * _BUCKETS),
                                                           F.lit(_BUCKETS - 1)).cast("int")))
        skeys = [f"_s_{s}" for s in strata]
        buckets = cand.groupBy(*skeys, "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"))
        w = Window.partitionBy(*skeys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        buckets = buckets.withColumn("_cum", F.sum("_c").over(w))
        totals = buckets.groupBy(*skeys).agg(F.max("_cum").alias("_total"), F.first("_k").alias("_k")).collect()
        short = {tuple(r[f"_s_{s}"] for s in strata) for r in totals if r["_total"] < r["_k"]}
        missing = {key for key, (n, k, t) in plan.items() if k > 0} - {
            tuple(r[f"_s_{s}"] for s in strata) for r in totals
        }
        short |= missing
        if not short:
            break
        for key in short:
            n, k, _ = plan[key]
            plan[key] = (n, k, 1.0)
        attempt += 1

    # Buckets wholly inside the sample, and the one bucket where it ends.
    edges = buckets.withColumn("_before", F.col("_cum") - F.col("_c"))
    full = edges.where(F.col("_cum") <= F.col("_k")).select(*skeys, "_b")
    edge = edges.where((F.col("_before") < F.col("_k")) & (F.col("_cum") > F.col("_k"))).select(
        *skeys, "_b", (F.col("_k") - F.col("_before")).alias("_need")
    )
    # Both hold at most one row per stratum and bucket: a bound counted above.
    if len(plan) * _BUCKETS <= 1_000_000:
        full, edge = F.broadcast(full), F.broadcast(edge)
    take_full = cand.join(full, [*skeys, "_b"], "left_semi")
    in_edge = cand.join(edge, [*skeys, "_b"], "inner")
    wr = Window.partitionBy(*skeys, "_b").orderBy("_u")
    take_edge = in_edge.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= F.col("_need"))
    return take_full.select(*cols).unionByName(take_edge.select(*cols))
