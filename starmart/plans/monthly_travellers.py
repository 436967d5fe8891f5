"""Distinct travellers of any span of months, from one small stored summary per month.

A summary is a sketch of the admission numbers seen in a month. Sketches of
several months merge into that of their union, so a traveller who comes in more
than one of them counts once, and the records are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import to_int
from starmart.sources import catalog

#: Registers of a sketch as a power of two: 16 KB a month, and estimates within 3% almost always.
SKETCH_SIZE = 14


def _month():
    return to_int("i94yr") * 100 + to_int("i94mon")


def _summaries(arrivals: DataFrame) -> DataFrame:
    numbers = F.hll_sketch_agg(F.col("admnum").cast("string"), F.lit(SKETCH_SIZE)).alias("travellers")
    return arrivals.where(_month().isNotNull()).groupBy(_month().alias("month")).agg(numbers)


def store_summaries(arrivals: DataFrame, table: str, path: str) -> None:
    """Summarise every month of the records in a new catalog table."""
    catalog.create_table(_summaries(arrivals), table, path, ("month",))


def renew_summaries(delivery: DataFrame, all_arrivals: DataFrame, table: str) -> list[int]:
    """Summarise anew the months that a delivery holds records of, and return them."""
    months = sorted(r[0] for r in delivery.select(_month()).distinct().collect() if r[0] is not None)
    if months:
        catalog.replace_partitions(_summaries(all_arrivals.where(_month().isin(months))), table)
    return months


def travellers_by_period(spark: SparkSession, table: str) -> DataFrame:
    """Estimated distinct travellers of every span of stored months, from ``first_month`` through ``last_month``."""
    by_month = Window.orderBy("month")
    months = catalog.read_table(spark, table).withColumn("upto", F.collect_list("month").over(by_month))
    spans = months.select(F.explode("upto").alias("first_month"), F.col("month").alias("last_month"), "travellers")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(
        F.hll_union_agg("travellers").over(so_far)).cast("double").alias("travellers_estimate"))
