"""Analyst reports over the arrival fact and its dimensions.

Each report is a ``DataFrame -> DataFrame`` function over the fact (as
``plans.model.build_fact`` defines it), the raw arrival records, or the
dimensions. The shape of every plan follows the same rules:

* aggregate first, so that each shuffle carries partial counts (one row per
  group and task) instead of fact rows; a hot port or carrier is combined
  map-side and never lands whole in one task;
* join code-list names onto the aggregated rows, not onto the fact;
* windows only run over aggregated rows whose partitions are bounded by the
  calendar or the code lists (a port's days in a month, a month's ports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import SAS_EPOCH, sas_days_to_date, to_int, yyyymmdd_to_date
from starmart.operators.lookups import lookup


def _count(name: str = "arrivals"):
    return F.count(F.lit(1)).alias(name)


# --------------------------------------------------------------------------
# Volumes by month, country, port, state.
# --------------------------------------------------------------------------

def monthly_arrivals_by_country(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Arrivals per record month and country of residence, with its name."""
    counts = fact.groupBy("year", "month", "ctry_of_res_code").agg(_count())
    named = lookup(counts, dim_country, "ctry_of_res_code", "country_code", {"country_name": "country_name"})
    return named.select("year", "month", "ctry_of_res_code", "country_name", "arrivals")


def top_ports_by_month(fact: DataFrame, port_labels: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest ports of each record month (ties by port code)."""
    counts = fact.where(F.col("port_code").isNotNull()).groupBy("year", "month", "port_code").agg(_count())
    w = Window.partitionBy("year", "month").orderBy(F.col("arrivals").desc(), F.col("port_code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    named = lookup(ranked, port_labels, "port_code", "port_code", {"port_name": "port_name"})
    return named.select("year", "month", "rank", "port_code", "port_name", "arrivals")


def arrivals_rollup_visa_mode(fact: DataFrame) -> DataFrame:
    """Counts per (purpose, mode), subtotals per purpose and a grand total."""
    rolled = fact.rollup("visa_code", "mode_code").agg(_count(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "visa_mode").when(F.col("_gid") == 1, "visa").otherwise("total")
    return rolled.select(level.alias("level"), "visa_code", "mode_code", "arrivals")


def stay_days(fact: DataFrame) -> DataFrame:
    """Fact rows with both dates and a departure not before arrival, with stay."""
    return fact.where(
        F.col("arrvl_dt").isNotNull() & F.col("depart_dt").isNotNull() & (F.col("depart_dt") >= F.col("arrvl_dt"))
    ).withColumn("stay", F.datediff("depart_dt", "arrvl_dt"))


def stay_length_by_country(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Average and longest stay in days per country of residence."""
    agg = stay_days(fact).groupBy("ctry_of_res_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay").alias("avg_stay_days"),
        F.max("stay").alias("max_stay_days"),
    )
    named = lookup(agg, dim_country, "ctry_of_res_code", "country_code", {"country_name": "country_name"})
    return named.select("ctry_of_res_code", "country_name", "stays", "avg_stay_days", "max_stay_days")


def missing_departure_share_by_visa_type(fact: DataFrame) -> DataFrame:
    """Share of arrivals without a recorded departure, per admission class."""
    agg = fact.groupBy("visa_type").agg(
        _count(), F.count_if(F.col("depart_dt").isNull()).alias("without_departure")
    )
    return agg.withColumn("share", F.col("without_departure") / F.col("arrivals"))


# Age bands: lower bound (inclusive) and label, in ascending order.
AGE_BANDS = ((0, "0-17"), (18, "18-29"), (30, "30-44"), (45, "45-59"), (60, "60+"))


def age_band(age_col: str = "age"):
    """Age band label; 'unknown' for a NULL or negative age."""
    a = F.col(age_col)
    expr = F.when(a.isNull() | (a < 0), "unknown")
    for lower, label in reversed(AGE_BANDS):
        expr = expr.when(a >= lower, label)
    return expr


def age_bands_by_gender(fact: DataFrame) -> DataFrame:
    """Traveller counts by gender (as stored) and age band."""
    return fact.groupBy(F.col("gender"), age_band().alias("age_band")).agg(_count())


def arrivals_by_state(fact: DataFrame) -> DataFrame:
    """Fact rows per destination state code as stored."""
    return fact.groupBy("dest_state_code").agg(_count())


def state_arrivals_vs_population(fact: DataFrame, dim_demographics: DataFrame) -> DataFrame:
    """Arrivals per destination state next to its population figures."""
    named = lookup(arrivals_by_state(fact), dim_demographics, "dest_state_code", "state_code",
                   {"total_pop": "total_pop", "foreign_born": "foreign_born"}, unique=False)
    return named.select("dest_state_code", "arrivals", "total_pop", "foreign_born")


def arrivals_per_capita_by_state(fact: DataFrame, dim_demographics: DataFrame) -> DataFrame:
    """Arrivals per 100,000 residents of the listed cities of each state."""
    pop = dim_demographics.where(F.col("total_pop") > 0).select(
        F.col("state_code").alias("dest_state_code"), "total_pop"
    )
    joined = arrivals_by_state(fact).join(pop, "dest_state_code", "inner")
    return joined.select(
        "dest_state_code", "arrivals", "total_pop",
        (F.col("arrivals") * F.lit(100000.0) / F.col("total_pop")).alias("per_100k"),
    )


def state_arrivals_by_mode_pivot(fact: DataFrame) -> DataFrame:
    """Arrivals per destination state with one column per transport mode."""
    m = F.col("mode_code")
    known = m.isin(1, 2, 3, 9)
    return fact.groupBy("dest_state_code").agg(
        F.count_if(m == 1).alias("air"),
        F.count_if(m == 2).alias("sea"),
        F.count_if(m == 3).alias("land"),
        F.count_if(m == 9).alias("not_reported"),
        F.count_if(m.isNull() | ~known).alias("other_mode"),
        F.count(F.lit(1)).alias("total"),
    )


def monthly_arrivals_by_purpose_pivot(fact: DataFrame) -> DataFrame:
    """Arrivals per record month with one column per visit purpose."""
    v = F.col("visa_code")
    return fact.groupBy("year", "month").agg(
        F.count_if(v == 1).alias("business"),
        F.count_if(v == 2).alias("pleasure"),
        F.count_if(v == 3).alias("student"),
        F.count_if(v.isNull() | ~v.isin(1, 2, 3)).alias("other_purpose"),
        F.count(F.lit(1)).alias("total"),
    )


# --------------------------------------------------------------------------
# Daily and weekly rhythm.
# --------------------------------------------------------------------------

def daily_arrivals(fact: DataFrame) -> DataFrame:
    """Fact rows per arrival date (dates present only)."""
    return fact.where(F.col("arrvl_dt").isNotNull()).groupBy("arrvl_dt").agg(_count())


def weekday_arrival_profile(fact: DataFrame) -> DataFrame:
    """Average arrivals per weekday (Sunday=1 .. Saturday=7)."""
    per_day = daily_arrivals(fact).withColumn("day_of_week", F.dayofweek("arrvl_dt"))
    agg = per_day.groupBy("day_of_week").agg(
        F.sum("arrivals").alias("arrivals"), F.count(F.lit(1)).alias("days")
    )
    return agg.withColumn("avg_per_day", F.col("arrivals") / F.col("days"))


def trailing_sum(daily: DataFrame, key_cols: list[str], date_col: str, value_col: str, days: int) -> DataFrame:
    """Sum of ``value_col`` over each date and the ``days - 1`` calendar days before it.

    Each daily value is spread to the dates it contributes to and summed
    there, an aggregation rather than an ordered window, so no single task
    ever holds a whole series. Missing days contribute 0.
    """
    spread = daily.select(
        *key_cols,
        F.explode(F.sequence(F.col(date_col), F.date_add(F.col(date_col), days - 1))).alias(date_col),
        F.col(value_col),
    )
    return spread.groupBy(*key_cols, date_col).agg(F.sum(value_col).alias(f"_trailing_{value_col}"))


def daily_arrivals_moving_average(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily arrivals with a trailing ``days``-day average (missing days are 0)."""
    daily = daily_arrivals(fact)
    sums = trailing_sum(daily, [], "arrvl_dt", "arrivals", days)
    return daily.join(sums, "arrvl_dt", "left").select(
        "arrvl_dt", "arrivals", (F.col("_trailing_arrivals") / F.lit(float(days))).alias("avg_7d")
    )


def port_daily_arrivals(fact: DataFrame) -> DataFrame:
    """Fact rows per port and arrival date, both present."""
    return (
        fact.where(F.col("port_code").isNotNull() & F.col("arrvl_dt").isNotNull())
        .groupBy("port_code", "arrvl_dt")
        .agg(_count())
    )


def daily_port_dashboard(fact: DataFrame, port_labels: DataFrame) -> DataFrame:
    """Daily arrivals per port with month-to-date running totals and the port name."""
    daily = port_daily_arrivals(fact)
    # A window partition is one port's days in one calendar month: at most 31 rows.
    w = (
        Window.partitionBy("port_code", F.trunc("arrvl_dt", "month"))
        .orderBy("arrvl_dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mtd = daily.withColumn("month_to_date", F.sum("arrivals").over(w))
    named = lookup(mtd, port_labels, "port_code", "port_code", {"port_name": "port_name"})
    return named.select("arrvl_dt", "port_code", "port_name", "arrivals", "month_to_date")


def peak_day_per_port(fact: DataFrame) -> DataFrame:
    """Busiest day of each port (earliest on ties) and its number of active days."""
    daily = port_daily_arrivals(fact)
    best = F.max(F.struct(F.col("arrivals"), F.datediff(F.lit(SAS_EPOCH), "arrvl_dt").alias("neg_day"),
                          F.col("arrvl_dt"))).alias("_best")
    agg = daily.groupBy("port_code").agg(best, F.count(F.lit(1)).alias("active_days"))
    return agg.select(
        "port_code",
        F.col("_best.arrvl_dt").alias("peak_date"),
        F.col("_best.arrivals").alias("peak_arrivals"),
        "active_days",
    )


# --------------------------------------------------------------------------
# Ports, carriers and flows.
# --------------------------------------------------------------------------

def port_month_over_month_change(fact: DataFrame) -> DataFrame:
    """Arrivals per port and record month against the calendar month before.

    The previous row of a port (by month) counts only when it is exactly the
    calendar month before; otherwise the port had no arrivals then. The
    window holds one port's months, a number the calendar bounds.
    """
    counts = (
        fact.where(F.col("port_code").isNotNull())
        .groupBy("port_code", "year", "month")
        .agg(_count())
        .withColumn("_ym", F.col("year") * 12 + F.col("month") - 1)
    )
    w = Window.partitionBy("port_code").orderBy("_ym")
    prev = F.when(F.lag("_ym").over(w) == F.col("_ym") - 1, F.lag("arrivals").over(w)).otherwise(F.lit(0))
    withprev = counts.withColumn("prev_arrivals", prev.cast("bigint"))
    change = F.col("arrivals") - F.col("prev_arrivals")
    return withprev.select(
        "port_code", "year", "month", "arrivals", "prev_arrivals",
        change.alias("change"),
        F.when(F.col("prev_arrivals") != 0, change / F.col("prev_arrivals")).alias("pct_change"),
    )


def share_within(counts: DataFrame, group_cols: list[str], value_col: str, share_name: str) -> DataFrame:
    """Each row's share of ``value_col`` within its group of aggregated rows."""
    w = Window.partitionBy(*group_cols)
    return counts.withColumn(share_name, F.col(value_col) / F.sum(value_col).over(w))


def airline_share_by_port(fact: DataFrame) -> DataFrame:
    """Each carrier's share of arrivals at each port."""
    counts = (
        fact.where(F.col("port_code").isNotNull() & F.col("airline").isNotNull())
        .groupBy("port_code", "airline")
        .agg(_count())
    )
    return share_within(counts, ["port_code"], "arrivals", "share")


def port_state_flows(fact: DataFrame) -> DataFrame:
    """Traveller flows from port of entry to destination state."""
    counts = fact.where(F.col("port_code").isNotNull()).groupBy("port_code", "dest_state_code").agg(_count())
    return share_within(counts, ["port_code"], "arrivals", "share_of_port")


def heavy_hitter_airlines(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Carriers with at least ``min_share`` of the rows that name a carrier.

    One scan of the fact: per-carrier counts are combined map-side and the
    total is a scalar subquery over the same aggregated rows, so no row of
    the fact is ever shipped whole and no cross join is planned.
    """
    counts = fact.where(F.col("airline").isNotNull()).groupBy("airline").agg(_count())
    total = counts.select(F.sum("arrivals")).scalar()
    return counts.where(F.col("arrivals") >= F.lit(min_share) * total).select(
        "airline", F.col("arrivals").cast("double").alias("arrivals_estimate")
    )


# --------------------------------------------------------------------------
# Record quality and deliveries.
# --------------------------------------------------------------------------

def late_delivery_summary(arrivals: DataFrame) -> DataFrame:
    """How late records reach each monthly file (lag from arrival to filing)."""
    lag = F.datediff(yyyymmdd_to_date("dtadfile"), sas_days_to_date("arrdate"))
    rows = arrivals.select(
        to_int("i94yr").alias("year"), to_int("i94mon").alias("month"), lag.alias("lag")
    )
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag").alias("dated"),
        F.count_if(F.col("lag") > 30).alias("late_over_30"),
        F.max("lag").alias("max_lag_days"),
    )


def age_birth_year_mismatch(fact: DataFrame) -> DataFrame:
    """Distribution of year - birth year - age (0 or 1 is consistent)."""
    diff = (F.col("year") - F.col("dob") - F.col("age")).alias("difference")
    return (
        fact.where(F.col("year").isNotNull() & F.col("dob").isNotNull() & F.col("age").isNotNull())
        .groupBy(diff)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def monthly_new_vs_returning_travellers(arrivals: DataFrame) -> DataFrame:
    """Per arrival month, travellers arriving for the first time and returning ones.

    One shuffle on the traveller: each traveller's distinct arrival months are
    gathered (at most one entry per calendar month, combined map-side), and
    every month after the first counts the traveller as returning.
    """
    d = sas_days_to_date("arrdate")
    months = arrivals.where(F.col("arrdate").isNotNull()).select(
        "admnum", (F.year(d) * 12 + F.month(d) - 1).alias("ym")
    )
    per_traveller = months.groupBy("admnum").agg(F.array_sort(F.collect_set("ym")).alias("yms"))
    exploded = per_traveller.select(
        F.posexplode("yms").alias("pos", "ym")
    )
    agg = exploded.groupBy("ym").agg(
        F.count(F.lit(1)).alias("travellers"), F.count_if(F.col("pos") > 0).alias("returning")
    )
    return agg.select(
        F.floor(F.col("ym") / 12).cast("int").alias("year"),
        (F.col("ym") % 12 + 1).cast("int").alias("month"),
        "travellers", "returning",
        (F.col("travellers") - F.col("returning")).alias("new_travellers"),
    )


def repeated_admission_numbers(arrivals: DataFrame) -> DataFrame:
    """Admission numbers held by two or more distinct record ids."""
    d = sas_days_to_date("arrdate")
    agg = arrivals.groupBy("admnum").agg(
        F.count_distinct("cicid").alias("records"),
        F.min(d).alias("first_arrival"),
        F.max(d).alias("last_arrival"),
    )
    return agg.where(F.col("records") >= 2)


def overstays_by_visa_type(current: DataFrame) -> DataFrame:
    """Travellers departing after their admitted-until date, per admission class."""
    from starmart.functions import mmddyyyy_to_date

    until = mmddyyyy_to_date("dtaddto")
    dep = sas_days_to_date("depdate")
    checkable = until.isNotNull() & F.col("depdate").isNotNull()
    agg = current.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(checkable).alias("checkable"),
        F.count_if(checkable & (dep > until)).alias("overstays"),
    )
    return agg.withColumn(
        "share", F.when(F.col("checkable") > 0, F.col("overstays") / F.col("checkable"))
    )


def value_frequencies(fact: DataFrame, columns: tuple[str, ...] = ("gender", "mode_code", "visa_code")) -> DataFrame:
    """Frequency table of several columns in one scan (NULL is its own value).

    Each row is expanded into one (column, value) pair per profiled column
    and all pairs are counted by a single aggregation.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")
    return (
        fact.select(pairs)
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def missing_arrival_days(fact: DataFrame) -> DataFrame:
    """Calendar days inside the fact's arrival date range with no arrival at all.

    A day without a single arrival usually means a delivery is missing. The
    calendar between the first and last arrival date is generated from one
    row (its length is bounded by the date range, not by the data) and the
    days present are removed with an anti join against the distinct dates,
    which are checkpointed once since both steps read them.
    """
    from starmart.sources.storage import checkpoint_df

    days = checkpoint_df(daily_arrivals(fact).select("arrvl_dt"))
    bounds = days.agg(F.min("arrvl_dt").alias("lo"), F.max("arrvl_dt").alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("arrvl_dt"))
    gaps = calendar.join(days, "arrvl_dt", "left_anti")
    return gaps.select(
        F.col("arrvl_dt").alias("missing_date"), F.year("arrvl_dt").alias("year"), F.month("arrvl_dt").alias("month")
    )


# Columns whose busiest value per month the skew report measures: (dimension, fact column).
SKEW_DIMENSIONS = (("port", "port_code"), ("airline", "airline"), ("state", "dest_state_code"))


def port_skew_report(fact: DataFrame) -> DataFrame:
    """Per record month and dimension: the busiest value and its share of the rows.

    Loaders size partitions and salting from it: a value holding a large
    share of a month lands in one task wherever that value is a key. Each
    fact row is expanded into its (dimension, value) pairs and counted in
    one aggregation; the ranking window then holds one month's values of
    one dimension, a number the code lists bound. NULL values count as a
    value; ties go to the smaller value.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in SKEW_DIMENSIONS
    ])).alias("p")
    counts = (
        fact.select("year", "month", pairs)
        .groupBy("year", "month", F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
        .agg(_count("rows"))
    )
    w = Window.partitionBy("year", "month", "dimension")
    ranked = counts.withColumn("_total", F.sum("rows").over(w)).withColumn(
        "_rank", F.row_number().over(w.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first()))
    )
    return ranked.where(F.col("_rank") == 1).select(
        "year", "month", "dimension", F.col("value").alias("top_value"), F.col("rows").alias("top_rows"),
        F.col("_total").alias("month_rows"), (F.col("rows") / F.col("_total")).alias("top_share"),
    )
