"""The daily port dashboard, stored by arrival month and refreshed month by month.

Month-to-date totals depend only on rows of their own calendar month, so a
late delivery is loaded by recomputing just the arrival months it touches
and replacing those partitions of the catalog table; other months keep their
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.reports import daily_port_dashboard
from starmart.sources import catalog

DASHBOARD_COLUMNS = ("arrvl_dt", "port_code", "port_name", "arrivals", "month_to_date")


def _month_key(date_col: str):
    return F.year(date_col) * 100 + F.month(date_col)


def _board(fact: DataFrame, port_labels: DataFrame) -> DataFrame:
    board = daily_port_dashboard(fact, port_labels)
    return board.withColumn("year", F.year("arrvl_dt")).withColumn("month", F.month("arrvl_dt"))


def store_dashboard(fact: DataFrame, port_labels: DataFrame, table: str, path: str) -> None:
    """Compute the whole dashboard and store it as a new catalog table by year and month of arrival."""
    catalog.create_table(_board(fact, port_labels), table, path, ("year", "month"))


def refresh_dashboard(fact: DataFrame, delivery_fact: DataFrame, port_labels: DataFrame, table: str) -> list[int]:
    """Recompute the arrival months present in a delivery and replace only those.

    ``fact`` is the whole fact after the delivery; ``delivery_fact`` its new
    rows. Returns the touched months as ``yyyymm`` numbers (bounded by the
    calendar, so they are collected).
    """
    months = sorted(
        r[0] for r in delivery_fact.where(F.col("arrvl_dt").isNotNull())
        .select(_month_key("arrvl_dt").alias("m")).distinct().collect()
    )
    if months:
        touched = fact.where(_month_key("arrvl_dt").isin(months))
        catalog.replace_partitions(_board(touched, port_labels), table)
    return months


def read_dashboard(spark: SparkSession, table: str) -> DataFrame:
    """The stored dashboard."""
    return catalog.read_table(spark, table).select(*DASHBOARD_COLUMNS)
