"""Validity rules for raw arrival records.

Every rule is a boolean column; one scan of the records evaluates all of
them, and each broken rule becomes one row ``(cicid, dtadfile, rule)``.
The two code-list rules are left joins against the (small) code lists,
reduced to one row per code first so a record is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import to_int, whole_number_text_to_int


def arrival_rule_violations(arrivals: DataFrame, state_labels: DataFrame, mode_labels: DataFrame) -> DataFrame:
    states = state_labels.select(F.col("state_code").alias("_state")).distinct().withColumn("_state_ok", F.lit(True))
    modes = (
        mode_labels.select(whole_number_text_to_int("mode_code").alias("_mode"))
        .where(F.col("_mode").isNotNull())
        .distinct()
        .withColumn("_mode_ok", F.lit(True))
    )
    a = arrivals.select("cicid", "dtadfile", "i94addr", "gender", "arrdate", "depdate", "i94mode")
    a = a.join(states, a["i94addr"] == states["_state"], "left")
    a = a.join(modes, a["i94mode"] == modes["_mode"].cast("double"), "left")
    rules = [
        ("missing_state", F.col("i94addr").isNull()),
        ("missing_gender", F.col("gender").isNull()),
        ("missing_arrival_date", F.col("arrdate").isNull()),
        ("state_not_listed", F.col("i94addr").isNotNull() & F.col("_state_ok").isNull()),
        ("mode_not_listed", F.col("i94mode").isNull() | F.col("_mode_ok").isNull()),
        ("departure_before_arrival",
         F.col("arrdate").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") < F.col("arrdate"))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return a.select("cicid", "dtadfile", F.explode(broken).alias("rule"))


# Visit purpose implied by the first letter of an admission class.
CLASS_PURPOSE = (("K", 1), ("P", 2), ("S", 3))


def visa_class_purpose_consistency(
    arrivals: DataFrame, class_purpose: tuple[tuple[str, int], ...] = CLASS_PURPOSE
) -> DataFrame:
    """Per admission class: purposes recorded and records whose purpose disagrees.

    Each class belongs to one visit purpose, given by its first letter; a
    record whose purpose differs is a coding error. Classes with an unknown
    letter have no expected purpose, and none of their records is counted
    as disagreeing. One aggregation over the records.
    """
    letter = F.substring(F.col("visatype"), 1, 1)
    expected = None
    for prefix, purpose in class_purpose:
        expected = F.when(letter == prefix, F.lit(purpose)) if expected is None else expected.when(
            letter == prefix, F.lit(purpose))
    purpose = F.col("i94visa").try_cast("int")
    rows = arrivals.select("visatype", purpose.alias("purpose"), expected.alias("expected"))
    return rows.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.first("expected", ignorenulls=True).alias("expected_purpose"),
        F.array_sort(F.collect_set("purpose")).alias("purposes"),
        F.count_if(F.col("expected").isNotNull() & ~F.col("purpose").eqNullSafe(F.col("expected")))
        .alias("mismatched"),
    )


def stay_outliers_by_visa_type(arrivals: DataFrame) -> DataFrame:
    """Per admission class: departures before arrival, or over a year past the admitted-until date.

    Both usually mean a mistyped date. ``dated`` counts records with both an
    arrival and a departure date; ``checkable`` those that also have a
    readable admitted-until date (not ``D/S``). One aggregation.
    """
    from starmart.functions import mmddyyyy_to_date, sas_days_to_date

    arrive, depart = sas_days_to_date("arrdate"), sas_days_to_date("depdate")
    until = mmddyyyy_to_date("dtaddto")
    dated = arrive.isNotNull() & depart.isNotNull()
    checkable = depart.isNotNull() & until.isNotNull()
    return arrivals.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(dated).alias("dated"),
        F.count_if(dated & (depart < arrive)).alias("departed_before_arrival"),
        F.count_if(checkable).alias("checkable"),
        F.count_if(checkable & (F.datediff(depart, until) > 365)).alias("over_a_year_late"),
    )


# Coded columns whose mix of values should be alike from month to month.
CODED_COLUMNS = (
    "i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "visapost", "occup", "entdepa", "entdepd", "entdepu",
    "matflag", "gender", "airline", "visatype",
)


def coding_changes_by_month(arrivals: DataFrame) -> DataFrame:
    """How much each coded column's mix of values differs from the monthly file before.

    ``distance`` is half the sum of the differences between the values' shares:
    0 for the same mix, 1 without a common value. Each file's shares are set
    against the next file's by moving them one place on, not by a join of files.
    """
    month = [to_int("i94yr").alias("year"), to_int("i94mon").alias("month")]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CODED_COLUMNS])
    counts = arrivals.select(*month, F.inline(values)).groupBy("year", "month", "column_name", "value").agg(F.count("*").alias("n"))
    files = arrivals.groupBy(*month).agg(F.count("*").alias("rows"))
    in_order = Window.orderBy("year", "month")
    files = files.select(
        "year", "month", "rows", F.lead("year").over(in_order).alias("next_year"), F.lead("month").over(in_order).alias("next_month"),
        (F.row_number().over(in_order) > 1).alias("compared"))
    shares = counts.join(files, ["year", "month"]).withColumn("share", F.col("n") / F.col("rows"))
    new = shares.where("compared").select("column_name", "year", "month", "value", F.col("share").alias("new"), F.lit(0.0).alias("old"))
    old = shares.where("next_year is not null").select(
        "column_name", F.col("next_year").alias("year"), F.col("next_month").alias("month"), "value", F.lit(0.0).alias("new"), F.col("share").alias("old"))
    both = new.unionByName(old).groupBy("column_name", "year", "month", "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    return both.groupBy("column_name", "year", "month").agg(
        (F.sum(F.abs(F.col("new") - F.col("old"))) / 2).alias("distance"),
        F.count_if(F.col("value").isNotNull() & (F.col("old") == 0)).alias("new_values"),
        F.count_if(F.col("value").isNotNull() & (F.col("new") == 0)).alias("lost_values"),
    )
