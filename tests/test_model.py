"""Warehouse model rules on small rows built here (some deliberately dirty)."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.latest import current_arrival_records
from starmart.plans import model

ARRIVAL_SCHEMA = ", ".join(
    f"{c} string" if c in {"i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
                           "matflag", "dtaddto", "gender", "insnum", "airline", "fltno", "visatype"}
    else f"{c} double"
    for c in model.ARRIVAL_COLUMNS
)


def arrival(**values):
    row = {c: None for c in model.ARRIVAL_COLUMNS}
    row.update({"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "i94visa": 2.0, "count": 1.0, "admnum": 7.0,
                "visatype": "PT"})
    row.update(values)
    return tuple(row[c] for c in model.ARRIVAL_COLUMNS)


def test_fact_keeps_blank_and_copies_drops_missing(spark):
    rows = [
        arrival(i94addr="", gender="M"),
        arrival(i94addr="XX", gender="F"),
        arrival(i94addr="XX", gender="F"),
        arrival(i94addr=None, gender="F"),
        arrival(i94addr="AB", gender=None),
    ]
    df = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
    fact = model.build_fact(df)
    assert fact.count() == 3
    rejected = model.rejected_records(df).select("reject_reason").collect()
    assert sorted(r[0] for r in rejected) == ["missing_gender", "missing_state"]


def test_dim_date_null_row_and_no_gaps(spark):
    rows = [arrival(i94addr="A", gender="M", arrdate=20454.0), arrival(i94addr="A", gender="M", arrdate=20456.0),
            arrival(i94addr="A", gender="M", arrdate=None)]
    dim = model.build_dim_date(model.build_fact(spark.createDataFrame(rows, ARRIVAL_SCHEMA)))
    assert dim.count() == 3
    assert dim.where(F.col("arrvl_dt").isNull()).where(F.col("year").isNull()).count() == 1


def test_demographics_sums_every_line_and_ignores_unreadable(spark):
    cols = ["city", "state", "median_age", "male_population", "female_population", "total_population",
            "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count"]
    rows = [
        ("A", "S", "30.5", "10", "10", "20", "1", "2", "2.5", "AA", "g1", "5"),
        ("A", "S", "30.5", "10", "10", "20", "1", "2", "2.5", "AA", "g2", "6"),
        ("B", "S", " 40.5", "1,000", "", " 5 ", None, None, "3.5", "AA", "g1", "1"),
        ("C", "T", None, None, None, None, None, None, None, "BB", "g1", "1"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = {r.state_code: r for r in model.build_dim_demographics(df).collect()}
    a = out["AA"]
    assert (a.male_pop, a.female_pop, a.total_pop, a.vet_cnt, a.foreign_born) == (20, 20, 45, 2, 4)
    assert abs(a.medn_age - (30.5 * 2 + 40.5) / 3) < 1e-5
    b = out["BB"]
    assert b.total_pop is None and b.medn_age is None


def test_current_record_tie_rules(spark):
    rows = [
        arrival(cicid=1.0, dtadfile="20160105", i94addr="A"),
        arrival(cicid=1.0, dtadfile="20160110", i94addr=None),
        arrival(cicid=1.0, dtadfile="20160110", i94addr="B", gender="M"),   # fewer nulls wins the tie
        arrival(cicid=2.0, dtadfile=None, i94addr="C"),
        arrival(cicid=2.0, dtadfile="bad", i94addr="D"),                    # unreadable counts as earliest
        arrival(cicid=2.0, dtadfile="20160101", i94addr="E"),
        arrival(cicid=3.0, dtadfile="20160101", i94addr="F"),
        arrival(cicid=3.0, dtadfile="20160101", i94addr="G"),               # greater row wins
        arrival(cicid=3.0, dtadfile="20160101", i94addr="G"),
    ]
    df = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
    cur = {r.cicid: r.i94addr for r in current_arrival_records(df).collect()}
    assert cur == {1.0: "B", 2.0: "E", 3.0: "G"}
    again = current_arrival_records(df.union(df).orderBy(F.rand(3)))
    assert {r.cicid: r.i94addr for r in again.collect()} == cur


def test_missing_arrival_days_lists_only_inner_gaps(spark):
    from starmart.plans.reports import missing_arrival_days

    rows = [arrival(i94addr="A", gender="M", arrdate=d) for d in (20454.0, 20454.0, 20457.0, 20459.0)]
    rows.append(arrival(i94addr="A", gender="M", arrdate=None))
    fact = model.build_fact(spark.createDataFrame(rows, ARRIVAL_SCHEMA))
    got = sorted(r.missing_date.isoformat() for r in missing_arrival_days(fact).collect())
    assert got == ["2016-01-02", "2016-01-03", "2016-01-05"]


def test_duplicate_keys_treat_null_as_a_value(spark):
    from starmart.operators.profiling import duplicate_keys

    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    rows = [(r.key_value, r.occurrences) for r in duplicate_keys(df, "t", ["k"]).collect()]
    assert len(rows) == 2 and set(rows) == {("1", 2), (None, 2)}


def test_shape_filters_required_fields_and_projects_in_order(spark):
    from pyspark.sql import functions as F

    from starmart.operators.shaping import rejected, shape

    df = spark.createDataFrame([(1, "a", 2.9), (2, None, 1.0), (None, "", -1.5)], "k int, s string, x double")
    out = shape(df, {"x_int": F.col("x").try_cast("int"), "s": F.col("s")}, required=["s"])
    assert out.columns == ["x_int", "s"]
    assert sorted(map(tuple, out.collect()), key=str) == [(-1, ""), (2, "a")]
    bad = rejected(df, ["s"], F.lit("missing_s")).collect()
    assert [(r.k, r.reject_reason) for r in bad] == [(2, "missing_s")]
