"""The arrival warehouse model: one fact and seven dimensions.

Each builder is a pure ``DataFrame -> DataFrame`` function; storing the
result is left to the build runner (``plans.warehouse``). All builders are
single projections, filters or one aggregation, so Catalyst prunes the raw
columns at the Parquet scan and pushes the fact's filter into it.

Fact ``fact_immigration`` (one row per arrival record with a destination
state and a gender, stored by year and month):

====================  ======  ========================================
column                type    from
====================  ======  ========================================
year, month           int     i94yr, i94mon (the monthly file)
ctry_of_res_code      int     i94res
port_code             string  i94port, unchanged
mode_code             int     i94mode
dest_state_code       string  i94addr, unchanged
age                   int     i94bir
visa_code             int     i94visa
dob                   int     biryear (birth year)
gender, airline       string  unchanged
visa_type             string  visatype, unchanged
arrvl_dt, depart_dt   date    arrdate, depdate as SAS day numbers
====================  ======  ========================================

Numbers become int by truncating toward zero; NaN or values outside the int
range become NULL instead of failing the job. Nothing is deduplicated:
identical rows can be different travellers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    calendar_columns,
    decimal_text_to_double,
    sas_days_to_date,
    to_int,
    whole_number_text_to_int,
)
from starmart.operators.shaping import all_present, rejected, shape

# Columns of the raw arrival records, in stored order.
ARRIVAL_COLUMNS = (
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode",
    "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup",
    "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum",
    "airline", "admnum", "fltno", "visatype",
)

# Columns of the fact, in their defined order.
FACT_COLUMNS = (
    "year", "month", "ctry_of_res_code", "port_code", "mode_code", "dest_state_code",
    "age", "visa_code", "dob", "gender", "airline", "visa_type", "arrvl_dt", "depart_dt",
)

FACT_PARTITIONS = ("year", "month")

# Fields a record needs to enter the fact.
REQUIRED_FIELDS = ("i94addr", "gender")

DIM_DATE_COLUMNS = (
    "arrvl_dt", "year", "month", "week_of_year", "day_of_year", "day_of_month",
    "day_of_week", "quarter",
)

DEMOGRAPHICS_COLUMNS = (
    "state_code", "medn_age", "male_pop", "female_pop", "total_pop", "vet_cnt",
    "foreign_born", "avg_hsehld_size",
)


def fact_expressions() -> dict:
    """The fact's typed columns, by name, as expressions over raw arrival columns."""
    return {
        "year": to_int("i94yr"),
        "month": to_int("i94mon"),
        "ctry_of_res_code": to_int("i94res"),
        "port_code": F.col("i94port"),
        "mode_code": to_int("i94mode"),
        "dest_state_code": F.col("i94addr"),
        "age": to_int("i94bir"),
        "visa_code": to_int("i94visa"),
        "dob": to_int("biryear"),
        "gender": F.col("gender"),
        "airline": F.col("airline"),
        "visa_type": F.col("visatype"),
        "arrvl_dt": sas_days_to_date("arrdate"),
        "depart_dt": sas_days_to_date("depdate"),
    }


def accepted_condition():
    """Condition a raw record must meet to enter the fact."""
    return all_present(REQUIRED_FIELDS)


def build_fact(arrivals: DataFrame) -> DataFrame:
    """Raw arrival records to the typed fact (filter, then one projection)."""
    return shape(arrivals, fact_expressions(), REQUIRED_FIELDS)


def reject_reason():
    """Why a raw record is kept out of the fact; NULL when it is accepted."""
    no_state = F.col("i94addr").isNull()
    no_gender = F.col("gender").isNull()
    return (
        F.when(no_state & no_gender, "missing_state_and_gender")
        .when(no_state, "missing_state")
        .when(no_gender, "missing_gender")
    )


def rejected_records(arrivals: DataFrame) -> DataFrame:
    """Raw records the fact build drops, all columns kept, with the reason."""
    return rejected(arrivals, REQUIRED_FIELDS, reject_reason())


def build_dim_date(fact: DataFrame) -> DataFrame:
    """One row per distinct arrival date of the fact, with calendar attributes.

    Distinct dates are taken first (a partial hash aggregate, so the shuffle
    carries at most one row per date and task), then the calendar is derived
    from the few distinct dates. A NULL arrival date yields one all-NULL row.
    """
    dates = fact.select("arrvl_dt").distinct()
    return dates.select(F.col("arrvl_dt"), *[c.alias(n) for n, c in calendar_columns("arrvl_dt").items()])


def build_dim_demographics(cities: DataFrame) -> DataFrame:
    """Per-state sums and unweighted means of the city figures.

    Grouped by ``state_code`` exactly as written. Every line counts, so a
    city listed once per population group adds its figures each time.
    Numeric text is parsed explicitly; unreadable text counts as NULL.
    """
    def num(c):
        return decimal_text_to_double(c)

    return cities.groupBy(F.col("state_code")).agg(
        F.avg(num("median_age")).cast("float").alias("medn_age"),
        to_int(F.sum(num("male_population"))).alias("male_pop"),
        to_int(F.sum(num("female_population"))).alias("female_pop"),
        to_int(F.sum(num("total_population"))).alias("total_pop"),
        to_int(F.sum(num("number_of_veterans"))).alias("vet_cnt"),
        to_int(F.sum(num("foreign_born"))).alias("foreign_born"),
        F.avg(num("average_household_size")).cast("float").alias("avg_hsehld_size"),
    )


def build_int_lookup(labels: DataFrame, code: str, name: str) -> DataFrame:
    """Lookup with an integer key parsed from padded whole-number text."""
    return labels.select(whole_number_text_to_int(code).alias(code), F.col(name))


def build_text_lookup(labels: DataFrame, code: str, name: str) -> DataFrame:
    """Lookup whose key and label pass through byte for byte."""
    return labels.select(F.col(code), F.col(name))


def build_dim_country(labels: DataFrame) -> DataFrame:
    """Country lookup: integer code from padded text, name unchanged."""
    return build_int_lookup(labels, "country_code", "country_name")


def build_dim_port(labels: DataFrame) -> DataFrame:
    """Port lookup: code and name unchanged."""
    return build_text_lookup(labels, "port_code", "port_name")


def build_dim_mode(labels: DataFrame) -> DataFrame:
    """Transport-mode lookup: integer code, name unchanged."""
    return build_int_lookup(labels, "mode_code", "mode_name")


def build_dim_state(labels: DataFrame) -> DataFrame:
    """Destination-state lookup: code and name unchanged."""
    return build_text_lookup(labels, "state_code", "state_name")


def build_dim_visa(labels: DataFrame) -> DataFrame:
    """Visit-purpose lookup: integer code, name unchanged."""
    return build_int_lookup(labels, "visa_code", "visa_name")


@dataclass(frozen=True)
class TableSpec:
    """How one warehouse table is built, stored and checked."""

    name: str
    columns: tuple[str, ...]
    source: str | None            # raw table it is built from; None: from the fact
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    checked_column: str = ""
    checked_type: str = ""


WAREHOUSE = (
    TableSpec("fact_immigration", FACT_COLUMNS, "arrivals", FACT_PARTITIONS, (), "year", "int"),
    TableSpec("dim_date", DIM_DATE_COLUMNS, None, ("year", "month"), ("arrvl_dt",), "year", "int"),
    TableSpec("dim_demographics", DEMOGRAPHICS_COLUMNS, "city_demographics", (), ("state_code",),
              "state_code", "string"),
    TableSpec("dim_country", ("country_code", "country_name"), "country_labels", (), ("country_code",),
              "country_code", "int"),
    TableSpec("dim_port", ("port_code", "port_name"), "port_labels", (), ("port_code",), "port_code", "string"),
    TableSpec("dim_mode", ("mode_code", "mode_name"), "mode_labels", (), ("mode_code",), "mode_code", "int"),
    TableSpec("dim_state", ("state_code", "state_name"), "state_labels", (), ("state_code",),
              "state_code", "string"),
    TableSpec("dim_visa", ("visa_code", "visa_name"), "visa_labels", (), ("visa_code",), "visa_code", "int"),
)

SPECS = {s.name: s for s in WAREHOUSE}

DIMENSION_BUILDERS = {
    "dim_demographics": build_dim_demographics,
    "dim_country": build_dim_country,
    "dim_port": build_dim_port,
    "dim_mode": build_dim_mode,
    "dim_state": build_dim_state,
    "dim_visa": build_dim_visa,
}


# Typed reading of the raw demographics lines: (source column, output name, kind).
CITY_NUMERIC_FIELDS = (
    ("median_age", "median_age", "double"),
    ("male_population", "male_pop", "bigint"),
    ("female_population", "female_pop", "bigint"),
    ("total_population", "total_pop", "bigint"),
    ("number_of_veterans", "veterans", "bigint"),
    ("foreign_born", "foreign_born", "bigint"),
    ("average_household_size", "household_size", "double"),
    ("count", "group_count", "bigint"),
)


def typed_city_demographics(cities: DataFrame) -> DataFrame:
    """Demographics lines with typed numbers and the fields that could not be read.

    Decimal fields are read as double, counts as bigint (optional sign and
    digits only), after dropping surrounding white space. ``bad_fields``
    names, in column order, the fields whose text was present and not blank
    but unreadable; it is empty when every field was read.
    """
    from starmart.functions import strip_space, whole_number_text_to_long

    parsed = {}
    bad = []
    for src, out, kind in CITY_NUMERIC_FIELDS:
        value = decimal_text_to_double(src) if kind == "double" else whole_number_text_to_long(src)
        parsed[out] = value
        present = F.col(src).isNotNull() & (F.length(strip_space(src)) > 0)
        bad.append(F.when(present & value.isNull(), F.lit(out)))
    bad_fields = F.filter(F.array(*bad), lambda x: x.isNotNull())
    return cities.select(
        "city", "state", "state_code", "race",
        *[parsed[out].alias(out) for _, out, _ in CITY_NUMERIC_FIELDS],
        bad_fields.alias("bad_fields"),
    ).select(
        "city", "state", "state_code", "race", "median_age", "male_pop", "female_pop", "total_pop",
        "veterans", "foreign_born", "household_size", "group_count", "bad_fields",
    )
