"""Edge cases of the column expressions, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    calendar_columns,
    decimal_text_to_double,
    label_status,
    mmddyyyy_to_date,
    sas_days_to_date,
    to_int,
    whole_number_text_to_int,
    whole_number_text_to_long,
    yyyymmdd_to_date,
)
from starmart.operators.profiling import exact_duplicate_rows


def test_to_int_truncates_and_nulls_bad_numbers(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (1e12,), (None,)], "x double")
    assert [r[0] for r in df.select(to_int("x")).collect()] == [2, -2, None, None, None]


def test_sas_days(spark):
    df = spark.createDataFrame([(0.0,), (3653.0,), (20545.9,), (-1.5,), (None,)], "x double")
    got = [r[0] for r in df.select(sas_days_to_date("x")).collect()]
    assert got == [dt.date(1960, 1, 1), dt.date(1970, 1, 1), dt.date(2016, 4, 1), dt.date(1959, 12, 31), None]


def test_whole_number_text(spark):
    df = spark.createDataFrame([(" 436 ",), ("\t12",), ("1.7",), ("",), ("+5",), ("x1",), (None,)], "x string")
    assert [r[0] for r in df.select(whole_number_text_to_int("x")).collect()] == [436, 12, None, None, 5, None, None]
    assert [r[0] for r in df.select(whole_number_text_to_long("x")).collect()] == [436, 12, None, None, 5, None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(" 267897",), ("141,271",), ("3.85",), ("",), (None,)], "x string")
    assert [r[0] for r in df.select(decimal_text_to_double("x")).collect()] == [267897.0, None, 3.85, None, None]


def test_text_dates(spark):
    df = spark.createDataFrame([("20160101", "06292016"), ("20161301", "D/S"), ("2016011", "02302016"),
                                (None, None)], "a string, b string")
    got = df.select(yyyymmdd_to_date("a"), mmddyyyy_to_date("b")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2016, 1, 1), dt.date(2016, 6, 29)), (None, None), (None, None),
                                       (None, None)]


def test_calendar_pairs_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 12, 31),), (None,)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    assert tuple(rows[0]) == (2016, 1, 53, 3, 3, 1, 1)   # a Sunday in ISO week 53 of 2015
    assert tuple(rows[1]) == (2016, 12, 52, 366, 31, 7, 4)
    assert tuple(rows[2]) == (None,) * 7


def test_label_status_prefixes_after_leading_blanks(spark):
    rules = [("INVALID", "invalid"), ("Collapsed", "collapsed"), ("No PORT Code", "unassigned")]
    df = spark.createDataFrame([("INVALID - X",), ("\tNo PORT Code (QTZ)",), (" Collapsed (A) B",),
                                ("invalid lower",), (None,)], "l string")
    got = [r[0] for r in df.select(label_status("l", rules)).collect()]
    assert got == ["invalid", "unassigned", "collapsed", "valid", "valid"]


def test_fact_projection_is_codegen_friendly(spark, sf_small):
    from starmart.plans import jobs

    plan = jobs.fact(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_casts_agree_with_python_on_generated_values(spark):
    import math
    import random
    import re

    rng = random.Random(7)
    doubles = [rng.uniform(-3e9, 3e9) for _ in range(300)] + [rng.uniform(-50, 50) for _ in range(300)]
    doubles += [float("nan"), float("inf"), -float("inf"), -0.0, 0.0, 2147483647.9, -2147483648.9, 2147483648.0]
    df = spark.createDataFrame([(d,) for d in doubles], "x double")
    got = [r[0] for r in df.select(to_int("x")).collect()]

    def expected_int(d):
        if math.isnan(d) or math.isinf(d):
            return None
        t = math.trunc(d)
        return t if -2**31 <= t < 2**31 else None

    assert got == [expected_int(d) for d in doubles]

    pieces = ["", " ", "\t", "+", "-", "0", "7", "12", "3.5", "1,000", "x", "99999999999"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) for _ in range(500)]
    tf = spark.createDataFrame([(t,) for t in texts], "t string")
    got_text = [r[0] for r in tf.select(whole_number_text_to_int("t")).collect()]

    def expected_text(t):
        s = t.strip()
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if -2**31 <= v < 2**31 else None

    assert got_text == [expected_text(t) for t in texts]


# SAS day numbers and the calendar attributes of their dates:
# (day number, date, year, month, ISO week, day of year, day of month, day of week, quarter).
CALENDAR_CASES = [
    (-1.0, "1959-12-31", 1959, 12, 53, 365, 31, 5, 4),
    (-0.75, "1960-01-01", 1960, 1, 53, 1, 1, 6, 1),
    (3653.0, "1970-01-01", 1970, 1, 1, 1, 1, 5, 1),
    (20456.0, "2016-01-03", 2016, 1, 53, 3, 3, 1, 1),
    (20513.0, "2016-02-29", 2016, 2, 9, 60, 29, 2, 1),
    (20545.75, "2016-04-01", 2016, 4, 13, 92, 1, 6, 2),
    (21549.0, "2018-12-31", 2018, 12, 1, 365, 31, 2, 4),
]


def test_sas_days_and_calendar_table(spark):
    rows = [(c[0],) for c in CALENDAR_CASES] + [(None,), (float("nan"),), (3e9,)]
    df = spark.createDataFrame(rows, "x double").select(sas_days_to_date("x").alias("d"))
    got = df.select(F.col("d").cast("string"), *[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    assert [tuple(r) for r in got[:len(CALENDAR_CASES)]] == [c[1:] for c in CALENDAR_CASES]
    assert all(all(v is None for v in r) for r in got[len(CALENDAR_CASES):])


def test_duplicates_differing_only_in_where_nulls_lie_are_not_copies(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, "b", None), (2, "b", None)]
    df = spark.createDataFrame(rows, "k int, x string, y string")
    assert [tuple(r) for r in exact_duplicate_rows(df, ["k"]).collect()] == [(2, 2)]
