"""Tables and reports over the current version of each arrival record.

Deliveries repeat records and correct them, so anything that follows a
traveller (who is in the country, which trip comes next) starts from one
current row per record id, or keeps every version with its dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import sas_days_to_date, yyyymmdd_to_date
from starmart.operators.codes import repair_codes
from starmart.operators.latest import arrival_version_rank, settle_repeats
from starmart.plans import model
from starmart.plans.current_records import by_record_id, read_current, upsert
from starmart.sources.storage import checkpoint_df

# Catch-all of the state list, for destinations it does not know.
OTHER_STATE = "99"

# Arrival columns that stays and published groups need besides ``cicid``.
STAY_FIELDS = ("admnum", "i94addr", "arrdate", "depdate")
GROUP_FIELDS = ("admnum", "i94yr", "i94mon", "i94res", "i94addr", "i94bir", "gender")


def build_clean_fact(current: DataFrame, port_labels: DataFrame, state_labels: DataFrame) -> DataFrame:
    """The fact with one row per record, repaired codes and no impossible values.

    Codes that match a listed one but for case or padding take the listed
    form; other destination states become the catch-all. Ages below 0 and
    departures before the arrival become NULL.
    """
    typed = {"cicid": F.col("cicid"), **model.fact_expressions()}
    fact = current.where(model.accepted_condition()).select(*[e.alias(n) for n, e in typed.items()])
    fact = repair_codes(fact, "port_code", port_labels, "port_code")
    fact = repair_codes(fact, "dest_state_code", state_labels, "state_code", OTHER_STATE)
    return fact.withColumns({
        "age": F.when(F.col("age") >= 0, F.col("age")),
        "depart_dt": F.when(~F.coalesce(F.col("depart_dt") < F.col("arrvl_dt"), F.lit(False)), F.col("depart_dt")),
    }).select(*typed)


def add_to_history(deliveries: DataFrame, table: str) -> None:
    """Store every version of the delivered records: one per record id and delivery date.

    Deliveries can be loaded in any order and more than once.
    """
    versions = deliveries.select(*model.ARRIVAL_COLUMNS, yyyymmdd_to_date("dtadfile").alias("valid_from"))
    upsert(versions, table, ["cicid", "valid_from"], arrival_version_rank(model.ARRIVAL_COLUMNS), by_record_id(), few_repeat=True)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored versions with their periods of validity and the columns each one changed.

    ``valid_to`` is the delivery date of the next version. Undated versions
    come before all dates. The periods are worked out here, so a late
    delivery never has to rewrite the versions around it. Records with a single
    version stay where they are stored. Others have at most one version a day,
    which bounds the rows a window holds.
    """
    first = {"valid_to": F.lit(None).cast("date"), "is_current": F.lit(True), "changed_columns": F.array().cast("array<string>")}
    versions = read_current(spark, table).select(*model.ARRIVAL_COLUMNS, "valid_from", *[v.alias(c) for c, v in first.items()])
    by_date = Window.partitionBy("cicid").orderBy(F.col("valid_from").asc_nulls_first())
    compared = [c for c in model.ARRIVAL_COLUMNS if c != "dtadfile"]

    def with_periods(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            *model.ARRIVAL_COLUMNS, "valid_from",
            F.lead("valid_from").over(by_date).alias("valid_to"),
            F.lead(F.lit(True)).over(by_date).isNull().alias("is_current"),
            F.lag(F.struct(*compared)).over(by_date).alias("_before"),
        )
        changes = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in compared])
        changed = F.when(F.col("_before").isNull(), first["changed_columns"]).otherwise(F.array_compact(changes))
        return rows.withColumn("changed_columns", changed)

    return settle_repeats(versions, ["cicid"], with_periods)


def _stays(current: DataFrame) -> DataFrame:
    return current.select(
        "cicid", "admnum", F.col("i94addr").alias("dest_state_code"),
        sas_days_to_date("arrdate").alias("arrival_date"), sas_days_to_date("depdate").alias("departure_date"),
    ).where(F.col("arrival_date").isNotNull())


def travellers_present_by_day(current: DataFrame) -> DataFrame:
    """Per destination state and day, the travellers in the country.

    Each stay adds one on its arrival day and takes one off the day after
    its departure. These changes are summed per state and day first, so the
    running total passes over days, not over stays. Stays without a departure
    are counted apart, from their arrival on.
    """
    left = F.col("departure_date")
    steps = F.array(
        F.struct(F.col("arrival_date").alias("day"), left.isNotNull().cast("long").alias("change"),
                 left.isNull().cast("long").alias("open")),
        F.struct(F.date_add(left, 1).alias("day"), F.lit(-1).cast("long").alias("change"),
                 F.lit(0).cast("long").alias("open")),
    )
    changes = (
        _stays(current).where(left.isNull() | (left >= F.col("arrival_date")))
        .select("dest_state_code", F.inline(steps))
        .where(F.col("day").isNotNull())
        .groupBy("dest_state_code", "day")
        .agg(F.sum("change").alias("change"), F.sum("open").alias("open"))
    )
    by_day = Window.partitionBy("dest_state_code").orderBy("day")
    levels = changes.select(
        "dest_state_code", "day",
        F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
        F.sum("change").over(by_day).alias("present"),
        F.sum("open").over(by_day).alias("without_departure"),
    ).where(F.col("present") > 0)
    return levels.select("dest_state_code", F.explode(F.sequence("day", "last_day")).alias("day"), "present",
                         "without_departure")


# Record ids per block when one traveller's trips of a day are numbered.
TRIP_BLOCK = 100_000


def build_traveller_trips(current: DataFrame) -> DataFrame:
    """Each traveller's visits in order, with the days since the last departure before.

    An admission number can stand for very many records (a placeholder, say),
    so trips are numbered in blocks of one arrival day and a range of record
    ids. Totals per block give each block its first number and the latest
    departure before it.
    """
    left = F.col("departure_date")
    trips = checkpoint_df(_stays(current).select(
        "admnum", "cicid", "arrival_date", F.when(left >= F.col("arrival_date"), left).alias("departure_date"),
        (F.col("cicid") - F.col("cicid") % TRIP_BLOCK).alias("_block"),
    ))
    block = ["admnum", "arrival_date", "_block"]
    earlier = Window.partitionBy("admnum").orderBy("arrival_date", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = trips.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), F.max("departure_date").alias("_left"))
    starts = totals.select(
        *[F.col(c).alias(f"_of_{c}") for c in block],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
        F.max("_left").over(earlier).alias("_left_before"),
    )
    same_block = F.lit(True)
    for c in block:
        same_block = same_block & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    in_block = Window.partitionBy(*block).orderBy("cicid")
    last_left = F.greatest("_left_before", F.max("departure_date").over(
        in_block.rowsBetween(Window.unboundedPreceding, -1)))
    return trips.join(starts, same_block).select(
        "admnum", (F.col("_start") + F.row_number().over(in_block)).cast("int").alias("trip_number"), "cicid",
        "arrival_date", "departure_date", F.datediff("arrival_date", last_left).alias("days_since_last_stay"),
    )


def arrivals_by_port_city(fact: DataFrame, port_labels: DataFrame, cities: DataFrame) -> DataFrame:
    """Arrivals at the ports of each listed city beside its population.

    A port belongs to the city and state its name gives (``CITY, ST``),
    whatever the case and padding. Figures repeated over a city's lines count
    once; cities without a port stay, with no arrivals.
    """
    from starmart.functions import strip_space, whole_number_text_to_long

    def key(c):
        return F.upper(strip_space(c))

    listed = cities.groupBy(key("city").alias("city"), key("state_code").alias("state_code")).agg(
        F.max(whole_number_text_to_long("total_population")).alias("total_pop"),
        F.max(whole_number_text_to_long("foreign_born")).alias("foreign_born"),
    )
    name_parts = r"(?s)^(.*),([^,]*)$"
    ports = port_labels.where(F.col("port_name").contains(",")).groupBy(
        key(F.regexp_extract("port_name", name_parts, 1)).alias("city"),
        key(F.regexp_extract("port_name", name_parts, 2)).alias("state_code"), "port_code",
    ).agg(F.count(F.lit(1)).alias("labels"))
    per_port = fact.groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    per_city = ports.join(per_port, "port_code", "left").groupBy("city", "state_code").agg(
        F.sum("labels").alias("ports"), F.sum("arrivals").alias("arrivals"))
    return listed.join(per_city, ["city", "state_code"], "left").select(
        "city", "state_code", F.coalesce("ports", F.lit(0).cast("long")).alias("ports"),
        F.coalesce("arrivals", F.lit(0).cast("long")).alias("arrivals"), "total_pop", "foreign_born",
    )


def stay_survival_by_visa_type(current: DataFrame, last_day: Column) -> DataFrame:
    """Share of each admission class still in the country after each number of days (Kaplan-Meier).

    A stay without a departure counts as under way until ``last_day``, the end of
    observation. Stays are counted per class and length first, so the running
    totals pass over days.
    """
    arrived, left = sas_days_to_date("arrdate"), sas_days_to_date("depdate")
    lengths = current.select("visatype", F.datediff(F.coalesce(left, last_day), arrived).alias("stay_days"), left.isNotNull().alias("_left"))
    per_day = lengths.where("stay_days >= 0").groupBy("visatype", "stay_days").agg(
        F.count("*").alias("_stays"), F.count_if("_left").alias("departures"))
    by_length = Window.partitionBy("visatype").orderBy("stay_days")
    at_risk = F.sum("_stays").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    rows = per_day.withColumn("at_risk", at_risk).where("departures > 0")
    staying = F.product(1 - F.col("departures") / F.col("at_risk")).over(by_length)
    return rows.select("visatype", "stay_days", "at_risk", "departures", staying.alias("share_staying"))


# Columns of a published group, and those left out one after another while a group is too small.
GROUP_COLUMNS = ("year", "month", "ctry_of_res_code", "dest_state_code", "gender", "age_from")
COARSER = ("age_from", "gender", "dest_state_code", "ctry_of_res_code")


def publish_anonymous_fact(current: DataFrame, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Arrivals in groups of at least ``least`` travellers, and the number of records withheld.

    Records whose group is too small are grouped again with one column less,
    through all of ``COARSER``; the rest is withheld. Every record counts in one
    group at most. Records are first counted per traveller and finest group.
    """
    fact = {name: value for name, value in model.fact_expressions().items() if name in GROUP_COLUMNS}
    age = model.fact_expressions()["age"]
    fact["age_from"] = F.when(age >= 0, F.floor(age / 10).cast("int") * 10)
    rest = current.where(model.accepted_condition()).groupBy(
        *[fact[c].alias(c) for c in GROUP_COLUMNS], F.col("admnum").alias("traveller")).agg(F.count("*").alias("records"))
    published = None
    for level in range(1, len(COARSER) + 2):
        rest = checkpoint_df(rest)
        kept = [c for c in GROUP_COLUMNS if c not in COARSER[: level - 1]]
        groups = rest.groupBy(*kept).agg(
            F.count_distinct("traveller").alias("travellers"), F.sum("records").alias("arrivals")).where(F.col("travellers") >= least)
        groups = checkpoint_df(groups)
        of_group = reduce(lambda a, b: a & b, (rest[c].eqNullSafe(groups[c]) for c in kept))
        rest = rest.join(groups, of_group, "left_anti")
        whole = [F.col(c) if c in kept else F.lit(None).cast(rest.schema[c].dataType).alias(c) for c in GROUP_COLUMNS]
        part = groups.select(F.lit(level).alias("level"), *whole, "travellers", "arrivals")
        published = part if published is None else published.unionByName(part)
    return published, rest.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("withheld_records"))
