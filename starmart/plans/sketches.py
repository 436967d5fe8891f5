"""Approximate summaries computed in one pass with mergeable sketches.

Spark's ``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(a Greenwald-Khanna summary) are aggregate functions with partial states:
each task builds a small sketch per group, and only sketches cross the
shuffle. Error bounds are set explicitly below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import to_int
from starmart.plans.reports import stay_days

# Relative standard deviation of the distinct-count sketch (1%: the 5%
# bound holds with a wide margin).
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error is at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_travellers_by_month(arrivals: DataFrame) -> DataFrame:
    """Estimated distinct admission numbers per monthly file."""
    return arrivals.groupBy(to_int("i94yr").alias("year"), to_int("i94mon").alias("month")).agg(
        F.approx_count_distinct("admnum", DISTINCT_RSD).cast("double").alias("travellers_estimate")
    )


def approx_age_quantiles_by_country(fact: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile age per country of residence."""
    q = F.percentile_approx("age", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = fact.where(F.col("age").isNotNull()).groupBy("ctry_of_res_code").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return agg.select(
        "ctry_of_res_code", "rows", F.col("_q")[0].alias("median_age"), F.col("_q")[1].alias("p90_age")
    )


def approx_median_stay_by_visa_type(fact: DataFrame) -> DataFrame:
    """Approximate median stay in days per admission class."""
    agg = stay_days(fact).groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("stays"), F.percentile_approx("stay", 0.5, QUANTILE_ACCURACY).alias("m")
    )
    return agg.select("visa_type", "stays", F.col("m").cast("int").alias("median_stay_days"))
