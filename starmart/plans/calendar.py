"""Calendar dimension over every date the fact uses (arrivals and departures)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_columns


def build_calendar_full(fact: DataFrame) -> DataFrame:
    """One row per distinct non-null arrival or departure date, with flags.

    Each fact row contributes its two dates; a single aggregation reduces
    them to distinct dates (combined map-side, so the shuffle carries at most
    one row per date and task) and records which role each date plays.
    """
    dates = fact.select(F.explode(F.array(
        F.struct(F.col("arrvl_dt").alias("d"), F.lit(True).alias("a"), F.lit(False).alias("p")),
        F.struct(F.col("depart_dt").alias("d"), F.lit(False).alias("a"), F.lit(True).alias("p")),
    )).alias("x")).where(F.col("x.d").isNotNull())
    distinct = dates.groupBy(F.col("x.d").alias("cal_date")).agg(
        F.bool_or("x.a").alias("is_arrival"), F.bool_or("x.p").alias("is_departure")
    )
    cal = calendar_columns("cal_date")
    return distinct.select("cal_date", *[c.alias(n) for n, c in cal.items()], "is_arrival", "is_departure")
