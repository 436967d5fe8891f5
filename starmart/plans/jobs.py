"""Jobs: one function per warehouse job or report, taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw tables as Parquet
(``arrivals.parquet``, ``city_demographics.parquet``, the five code lists
and ``label_catalogs.parquet``). Each job reads what it needs, builds the
fact and dimensions as lazy plans, and returns a DataFrame; nothing is
collected. Jobs that store tables (builds, refreshes, quarantines) write
under a fresh folder in the session's shared checkpoint folder and return
what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import codes, latest, profiling, sampling
from starmart.operators.shaping import shape
from starmart.plans import model, quality, reports, travellers, warehouse
from starmart.sources import catalog, storage
from starmart.sources.tables import read_table


# --------------------------------------------------------------------------
# Inputs.
# --------------------------------------------------------------------------

def arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw arrival records as delivered."""
    return read_table(spark, source_dir, "arrivals")


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as a lazy plan over the raw arrival records."""
    return model.build_fact(arrivals(spark, source_dir))


def dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One warehouse dimension as a lazy plan over the raw inputs."""
    return warehouse.build_table(spark, source_dir, name)


# --------------------------------------------------------------------------
# Warehouse tables, built and stored.
# --------------------------------------------------------------------------

def _build_and_store(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    root = storage.new_run_folder(spark, name)
    if name == "dim_date":
        # The date dimension is derived from the stored fact.
        warehouse.store_table(warehouse.build_table(spark, source_dir, "fact_immigration"), root,
                              "fact_immigration")
        df = warehouse.build_table(spark, source_dir, "dim_date", stored_root=root)
    else:
        df = warehouse.build_table(spark, source_dir, name)
    warehouse.store_table(df, root, name)
    return warehouse.read_stored(spark, root, name)


def build_fact_immigration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed arrival fact stored by year and month, read back."""
    return _build_and_store(spark, source_dir, "fact_immigration")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the arrival dates left in the fact, stored by year and month."""
    return _build_and_store(spark, source_dir, "dim_date")


def build_dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-state sums and means of the city figures, stored."""
    return _build_and_store(spark, source_dir, "dim_demographics")


def build_dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country lookup with integer codes (every listed row kept), stored."""
    return _build_and_store(spark, source_dir, "dim_country")


def build_dim_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port lookup with codes and names copied byte for byte, stored."""
    return _build_and_store(spark, source_dir, "dim_port")


def build_dim_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transport-mode lookup with integer codes, stored."""
    return _build_and_store(spark, source_dir, "dim_mode")


def build_dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destination-state lookup copied byte for byte, catch-all code kept, stored."""
    return _build_and_store(spark, source_dir, "dim_state")


def build_dim_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit-purpose lookup with integer codes, stored."""
    return _build_and_store(spark, source_dir, "dim_visa")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight tables stored under one fresh root; the manifest of row counts."""
    return warehouse.build_warehouse(spark, source_dir, storage.new_run_folder(spark, "warehouse"))


def describe_warehouse_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data dictionary of a freshly stored warehouse: position, column, type, nullability."""
    root = storage.new_run_folder(spark, "warehouse")
    warehouse.build_warehouse(spark, source_dir, root)
    return quality.describe_warehouse(spark, root)


def build_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meaning and origin of every column of a freshly stored warehouse, read from its tables."""
    from starmart.plans.dictionary import data_dictionary

    root = storage.new_run_folder(spark, "warehouse")
    warehouse.build_warehouse(spark, source_dir, root)
    return data_dictionary(spark, {s.name: warehouse.table_folder(root, s.name) for s in model.WAREHOUSE})


def lay_out_fact_by_port_and_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact in blocks by port and date; per filter value, the rows it has and those to read."""
    from starmart.plans.layout import lay_out_fact, rows_to_read

    path = f"{storage.new_run_folder(spark, 'layout')}/fact_immigration"
    lay_out_fact(fact(spark, source_dir), path)
    return rows_to_read(spark, path)


def run_quality_checks(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Build the warehouse, then run the sixteen checks on the stored tables.

    Failed checks are rows of the report; with ``raise_on_failure`` a failed
    check also raises ``QualityCheckError``.
    """
    root = storage.new_run_folder(spark, "warehouse")
    warehouse.build_warehouse(spark, source_dir, root)
    report = quality.run_quality_checks(spark, root)
    return quality.raise_on_failure(report) if raise_on_failure else report


def reconcile_fact_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source records against stored fact rows plus rejected records."""
    root = storage.new_run_folder(spark, "warehouse")
    warehouse.store_table(warehouse.build_table(spark, source_dir, "fact_immigration"), root, "fact_immigration")
    stored = warehouse.read_stored(spark, root, "fact_immigration")
    return quality.reconcile_fact_counts(arrivals(spark, source_dir), stored)


def compact_fact_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact, compact its partitions, return it as the catalog then has it."""
    database = catalog.new_database(spark, "compaction")
    root = catalog.database_folder(spark, database)
    warehouse.store_table(warehouse.build_table(spark, source_dir, "fact_immigration"), root, "fact_immigration")
    warehouse.register_warehouse(spark, root, database)
    warehouse.compact_partitions(spark, f"{database}.fact_immigration")
    return warehouse.read_registered(spark, database, "fact_immigration")


def quarantine_rejected_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records the fact build rejects, with the reason, stored beside the fact.

    The fact and the quarantine are stored under one root, so every source
    record is in exactly one of the two folders.
    """
    root = storage.new_run_folder(spark, "warehouse")
    warehouse.store_table(warehouse.build_table(spark, source_dir, "fact_immigration"), root, "fact_immigration")
    warehouse.store_quarantine(spark, source_dir, root)
    path = warehouse.table_folder(root, warehouse.QUARANTINE_TABLE)
    return spark.read.parquet(path).select(*model.ARRIVAL_COLUMNS, "reject_reason")


def validate_arrival_records(spark: SparkSession, source_dir: str, report_path: str | None = None) -> DataFrame:
    """Validity rule violations, one row per record and rule, stored as a report.

    The report goes to ``report_path``, for example beside the source. Without
    one it goes to a fresh work folder, since a source may be read-only.
    """
    from starmart.plans.validation import arrival_rule_violations

    report = arrival_rule_violations(
        arrivals(spark, source_dir), read_table(spark, source_dir, "state_labels"),
        read_table(spark, source_dir, "mode_labels"),
    )
    path = report_path or f"{storage.new_run_folder(spark, 'validation')}/arrival_violations"
    storage.write_parquet(report, path)
    return spark.read.parquet(path).select("cicid", "dtadfile", "rule")


# --------------------------------------------------------------------------
# Reports over the fact.
# --------------------------------------------------------------------------

def count_arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw arrival records, copies and incomplete rows included."""
    return profiling.count_rows(arrivals(spark, source_dir))


def preview_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five fact rows in a fixed order over all columns, for a quick look."""
    return profiling.preview_rows(fact(spark, source_dir), 5, list(model.FACT_COLUMNS))


def profile_arrival_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every raw arrival column and every fact column, with row counts."""
    raw = arrivals(spark, source_dir)
    return profiling.profile_nulls_of_views(raw, [
        ("arrivals", None, {c: F.col(c) for c in raw.columns}),
        ("fact_immigration", model.accepted_condition(), model.fact_expressions()),
    ])


def value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency tables of gender, transport mode and visit purpose over the fact."""
    return reports.value_frequencies(fact(spark, source_dir))


def monthly_arrivals_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per record month and country of residence, with the country name."""
    return reports.monthly_arrivals_by_country(fact(spark, source_dir), dimension(spark, source_dir, "dim_country"))


def top_ports_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest ports of each record month, with port names."""
    return reports.top_ports_by_month(fact(spark, source_dir), read_table(spark, source_dir, "port_labels"))


def arrivals_rollup_visa_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals by purpose and mode, with subtotals per purpose and a grand total."""
    return reports.arrivals_rollup_visa_mode(fact(spark, source_dir))


def stay_length_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average and longest stay in days per country of residence."""
    return reports.stay_length_by_country(fact(spark, source_dir), dimension(spark, source_dir, "dim_country"))


def missing_departure_share_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of arrivals without a recorded departure, per admission class."""
    return reports.missing_departure_share_by_visa_type(fact(spark, source_dir))


def age_bands_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traveller counts by gender and age band."""
    return reports.age_bands_by_gender(fact(spark, source_dir))


def arrivals_per_capita_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per 100,000 residents of the listed cities of each state."""
    return reports.arrivals_per_capita_by_state(
        fact(spark, source_dir), dimension(spark, source_dir, "dim_demographics")
    )


def state_arrivals_vs_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per destination state next to its population and foreign-born count."""
    return reports.state_arrivals_vs_population(
        fact(spark, source_dir), dimension(spark, source_dir, "dim_demographics")
    )


def weekday_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average arrivals per weekday, the weekly rhythm."""
    return reports.weekday_arrival_profile(fact(spark, source_dir))


def daily_arrivals_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals with a trailing seven-day average (missing days count 0)."""
    return reports.daily_arrivals_moving_average(fact(spark, source_dir))


def port_month_over_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port and month against the calendar month before."""
    return reports.port_month_over_month_change(fact(spark, source_dir))


def airline_share_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's share of the arrivals at each port."""
    return reports.airline_share_by_port(fact(spark, source_dir))


def peak_day_per_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Busiest arrival day of each port and its number of active days."""
    return reports.peak_day_per_port(fact(spark, source_dir))


def port_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traveller flows from port of entry to destination state, with shares per port."""
    return reports.port_state_flows(fact(spark, source_dir))


def state_arrivals_by_mode_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per destination state with one column per transport mode."""
    return reports.state_arrivals_by_mode_pivot(fact(spark, source_dir))


def monthly_arrivals_by_purpose_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per record month with one column per visit purpose."""
    return reports.monthly_arrivals_by_purpose_pivot(fact(spark, source_dir))


def late_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late records reach each monthly file (lag from arrival to filing)."""
    return reports.late_delivery_summary(arrivals(spark, source_dir))


def age_birth_year_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of record year minus birth year minus age (0 or 1 is consistent)."""
    return reports.age_birth_year_mismatch(fact(spark, source_dir))


def monthly_new_vs_returning_travellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival month, first-time and returning travellers."""
    return reports.monthly_new_vs_returning_travellers(arrivals(spark, source_dir))


def overstays_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records departing after their admitted-until date, per admission class."""
    current = latest.current_arrival_fields(arrivals(spark, source_dir), ["visatype", "arrdate", "depdate", "dtaddto"])
    return reports.overstays_by_visa_type(current)


def daily_port_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily port counts with month-to-date totals, stored by month of arrival.

    Stored as a catalog table by year and month, so a later refresh
    (``plans.dashboard.refresh_dashboard``) rewrites only the months it
    recomputes.
    """
    from starmart.plans.dashboard import read_dashboard, store_dashboard

    database = catalog.new_database(spark, "dashboard")
    table, path = f"{database}.daily_port", f"{catalog.database_folder(spark, database)}/daily_port"
    store_dashboard(fact(spark, source_dir), read_table(spark, source_dir, "port_labels"), table, path)
    return read_dashboard(spark, table)


def heavy_hitter_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers bringing at least one percent of the arrivals, with their counts."""
    return reports.heavy_hitter_airlines(fact(spark, source_dir))


def repeated_admission_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission numbers held by several record ids, with first and last arrival."""
    return reports.repeated_admission_numbers(arrivals(spark, source_dir))


def exact_duplicate_arrival_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records delivered more than once unchanged, with the copy count."""
    return profiling.exact_duplicate_rows(arrivals(spark, source_dir), ["cicid", "admnum", "dtadfile"])


def merge_arrival_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every record, upserted into a stored table by cicid."""
    from starmart.plans.current_records import read_current, upsert_current_records

    table = f"{catalog.new_database(spark, 'current')}.current_arrivals"
    upsert_current_records(arrivals(spark, source_dir), table)
    return read_current(spark, table).select(*model.ARRIVAL_COLUMNS)


def build_dim_calendar_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of every arrival and departure date of the fact, stored by month."""
    from starmart.plans.calendar import build_calendar_full

    cal = build_calendar_full(fact(spark, source_dir))
    path = f"{storage.new_run_folder(spark, 'calendar')}/dim_calendar"
    storage.write_parquet(cal, path, ["year", "month"])
    cols = ["cal_date", "year", "month", "week_of_year", "day_of_year", "day_of_month", "day_of_week",
            "quarter", "is_arrival", "is_departure"]
    return spark.read.parquet(path).select(*cols)


# --------------------------------------------------------------------------
# Code lists and referential integrity.
# --------------------------------------------------------------------------

def classify_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes marked valid, invalid, collapsed or unassigned from their labels."""
    return codes.classify_codes(dimension(spark, source_dir, "dim_country"), "country_name",
                                codes.COUNTRY_STATUS_RULES)


def classify_port_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port codes marked valid, invalid, collapsed or unassigned from their labels."""
    return codes.classify_codes(dimension(spark, source_dir, "dim_port"), "port_name", codes.PORT_STATUS_RULES)


def conform_state_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with unlisted destination states replaced by the catch-all code '99'."""
    return codes.conform_codes(fact(spark, source_dir), "dest_state_code",
                               read_table(spark, source_dir, "state_labels"), "state_code", "99")


# Relationships of the fact to its dimensions: (name, fact column, dimension, key).
RELATIONSHIPS = (
    ("country", "ctry_of_res_code", "dim_country", "country_code"),
    ("port", "port_code", "dim_port", "port_code"),
    ("mode", "mode_code", "dim_mode", "mode_code"),
    ("state", "dest_state_code", "dim_state", "state_code"),
    ("visa", "visa_code", "dim_visa", "visa_code"),
    ("demographics", "dest_state_code", "dim_demographics", "state_code"),
)


def _code_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relationship and distinct fact code: rows and whether it is listed.

    The fact is scanned once. Rows are counted by their combination of codes
    first, and only the counted combinations are expanded into single codes.
    """
    codes_of_row = list(dict.fromkeys(col for _, col, _, _ in RELATIONSHIPS))
    f = fact(spark, source_dir).groupBy(*codes_of_row).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(rel).alias("relationship"), F.col(col).cast("string").alias("code"))
        for rel, col, _, _ in RELATIONSHIPS
    ])).alias("p")
    per_code = f.select(pairs, "_n").groupBy(
        F.col("p.relationship").alias("relationship"), F.col("p.code").alias("code")
    ).agg(F.sum("_n").alias("fact_rows"))
    known = None
    for rel, _, dim_name, key in RELATIONSHIPS:
        d = dimension(spark, source_dir, dim_name).select(
            F.lit(rel).alias("relationship"), F.col(key).cast("string").alias("code")
        ).where(F.col("code").isNotNull())
        known = d if known is None else known.unionByName(d)
    known = known.distinct().withColumn("matched", F.lit(True))
    joined = per_code.join(known, ["relationship", "code"], "left")
    return joined.select("relationship", "code", "fact_rows", F.coalesce("matched", F.lit(False)).alias("matched"))


def unmatched_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact relationship: rows with no code, rows with an unlisted code, unlisted codes."""
    m = _code_matches(spark, source_dir)
    agg = m.groupBy("relationship").agg(
        F.sum(F.when(F.col("code").isNull(), F.col("fact_rows")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("code").isNotNull() & ~F.col("matched"), F.col("fact_rows")).otherwise(0))
        .alias("unmatched_rows"),
        F.count_if(F.col("code").isNotNull() & ~F.col("matched")).alias("unmatched_codes"),
    )
    rels = spark.createDataFrame([(r[0],) for r in RELATIONSHIPS], "relationship string")
    out = rels.join(agg, "relationship", "left")
    return out.select(
        "relationship",
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce("unmatched_rows", F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce("unmatched_codes", F.lit(0)).cast("bigint").alias("unmatched_codes"),
    )


def unmatched_code_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact code its dimension does not list, with the rows carrying it."""
    m = _code_matches(spark, source_dir)
    return m.where(F.col("code").isNotNull() & ~F.col("matched")).select("relationship", "code", "fact_rows")


# The five code lists: (table, code column, label column).
CODE_LISTS = (
    ("country_labels", "country_code", "country_name"),
    ("port_labels", "port_code", "port_name"),
    ("state_labels", "state_code", "state_name"),
    ("mode_labels", "mode_code", "mode_name"),
    ("visa_labels", "visa_code", "visa_name"),
)


def label_shared_by_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels held by several codes of one code list, with the sorted codes."""
    out = None
    for table, code_col, label_col in CODE_LISTS:
        part = codes.label_shared_by_codes(read_table(spark, source_dir, table), table, code_col, label_col)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys occurring more than once in the dimensions and the raw demographics lines."""
    checks = [(s.name, list(s.key)) for s in model.WAREHOUSE if s.key]
    out = None
    for name, keys in checks:
        part = profiling.duplicate_keys(dimension(spark, source_dir, name), name, keys)
        out = part if out is None else out.unionByName(part)
    cities = profiling.duplicate_keys(read_table(spark, source_dir, "city_demographics"), "city_demographics",
                                      ["city", "state_code", "race"])
    return out.unionByName(cities)


def extract_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup rows (list, code, label) extracted from the label catalog documents."""
    return codes.extract_code_labels(read_table(spark, source_dir, "label_catalogs"))


def current_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current code list merged from all catalog issues, stored with one folder per list."""
    catalogs = read_table(spark, source_dir, "label_catalogs")
    current = codes.current_code_labels(codes.extract_code_labels(catalogs), catalogs)
    database = catalog.new_database(spark, "codes")
    table, path = f"{database}.current_labels", f"{catalog.database_folder(spark, database)}/current_labels"
    catalog.create_table(current, table, path, ("list_name",))
    return catalog.read_table(spark, table).select("list_name", "code", "label", "issued", "retired")


def label_changes_between_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes added, removed or relabelled between consecutive catalog issues."""
    catalogs = read_table(spark, source_dir, "label_catalogs")
    return codes.label_changes_between_issues(codes.extract_code_labels(catalogs), catalogs)


# --------------------------------------------------------------------------
# Joins for analysts.
# --------------------------------------------------------------------------

def join_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its country-of-residence name."""
    from starmart.operators.lookups import lookup

    return lookup(fact(spark, source_dir), dimension(spark, source_dir, "dim_country"), "ctry_of_res_code",
                  "country_code", {"country_name": "country_name"})


def decode_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row decoded through all seven dimensions, row count preserved."""
    from starmart.plans.star import decode_star as decode

    return decode(fact(spark, source_dir), {n: dimension(spark, source_dir, n) for n in model.DIMENSION_BUILDERS})


def correlate_arrivals_with_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of arrivals per state with each demographic measure."""
    from starmart.plans.star import correlate_with_demographics

    return correlate_with_demographics(fact(spark, source_dir), dimension(spark, source_dir, "dim_demographics"))


def ad_hoc_sql_over_star(spark: SparkSession, source_dir: str, sql: str | None = None) -> DataFrame:
    """Run analyst SQL with the fact and dimensions bound to their table names.

    The default statement counts arrivals per state with the state's name.
    """
    from starmart.plans.star import run_sql_over_star

    tables = {"fact_immigration": fact(spark, source_dir)}
    tables.update({n: dimension(spark, source_dir, n) for n in model.DIMENSION_BUILDERS})
    tables["dim_date"] = dimension(spark, source_dir, "dim_date")
    return run_sql_over_star(spark, tables, sql)


# --------------------------------------------------------------------------
# Approximate summaries and sampling.
# --------------------------------------------------------------------------

def approx_distinct_travellers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct travellers per monthly file (HyperLogLog++)."""
    from starmart.plans.sketches import approx_distinct_travellers_by_month as run

    return run(arrivals(spark, source_dir))


def travellers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct travellers of every span of months, from stored monthly summaries."""
    from starmart.plans import monthly_travellers

    database = catalog.new_database(spark, "travellers")
    table, path = f"{database}.monthly_travellers", f"{catalog.database_folder(spark, database)}/monthly_travellers"
    monthly_travellers.store_summaries(arrivals(spark, source_dir), table, path)
    return monthly_travellers.travellers_by_period(spark, table)


def approx_age_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per country of residence."""
    from starmart.plans.sketches import approx_age_quantiles_by_country as run

    return run(fact(spark, source_dir))


def approx_median_stay_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median stay in days per admission class."""
    from starmart.plans.sketches import approx_median_stay_by_visa_type as run

    return run(fact(spark, source_dir))


def sample_fact_by_month(spark: SparkSession, source_dir: str, seed: int | None = None) -> DataFrame:
    """One percent of the fact, exactly ceil(n/100) rows per record month.

    Rows are drawn by their place in the source files, so a seed gives the
    same rows on any cluster.
    """
    place = {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    rows = shape(arrivals(spark, source_dir), model.fact_expressions() | place, model.REQUIRED_FIELDS)
    return sampling.stratified_sample(rows, ["year", "month"], 0.01, seed, row_id=list(place))


def load_city_demographics_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics lines with typed numbers and a list of unreadable fields."""
    return model.typed_city_demographics(read_table(spark, source_dir, "city_demographics"))


# --------------------------------------------------------------------------
# Models.
# --------------------------------------------------------------------------

def cluster_states_by_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """States grouped by arrival mix and demographics (k-means on standardised features)."""
    from starmart.plans.learning import cluster_states, state_profiles

    return cluster_states(state_profiles(fact(spark, source_dir), dimension(spark, source_dir, "dim_demographics")))


def predict_stay_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of a stay-length model (rmse, mae, r2) against the mean."""
    from starmart.plans.learning import stay_length_model

    return stay_length_model(fact(spark, source_dir))[0]


def predict_departure_recorded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of a model of missing departures (auc, log loss)."""
    from starmart.plans.learning import departure_recorded_model

    return departure_recorded_model(fact(spark, source_dir))[0]


def forecast_daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port for the four weeks after the last arrival date."""
    from starmart.plans.learning import forecast_port_arrivals

    return forecast_port_arrivals(reports.port_daily_arrivals(fact(spark, source_dir)))


def visa_class_purpose_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission classes whose records carry a visit purpose other than the class's own."""
    from starmart.plans.validation import visa_class_purpose_consistency as check

    return check(arrivals(spark, source_dir))


def missing_arrival_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days inside the fact's arrival range without any arrival (a sign of a missing delivery)."""
    return reports.missing_arrival_days(fact(spark, source_dir))


def port_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Busiest port, carrier and destination state per month, with their share of the rows."""
    return reports.port_skew_report(fact(spark, source_dir))


def stay_outliers_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per admission class, departures before arrival or over a year past the admitted-until date."""
    from starmart.plans.validation import stay_outliers_by_visa_type as outliers

    return outliers(arrivals(spark, source_dir))


# --------------------------------------------------------------------------
# Travellers: corrected records, their versions, stays and trips.
# --------------------------------------------------------------------------

def build_clean_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One corrected fact row per record id, codes repaired, stored by year and month."""
    clean = travellers.build_clean_fact(
        latest.current_arrival_records(arrivals(spark, source_dir)),
        read_table(spark, source_dir, "port_labels"), read_table(spark, source_dir, "state_labels"),
    )
    path = f"{storage.new_run_folder(spark, 'clean-fact')}/fact_clean"
    with storage.files_side_by_side(spark):
        storage.write_parquet(clean, path, model.FACT_PARTITIONS)
    return spark.read.schema(clean.schema).parquet(path).select(*clean.columns)


def build_arrival_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each arrival record with its period of validity, stored."""
    table = f"{catalog.new_database(spark, 'history')}.arrival_history"
    travellers.add_to_history(arrivals(spark, source_dir), table)
    return travellers.read_history(spark, table)


def travellers_present_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers in the country per destination state and day."""
    return travellers.travellers_present_by_day(
        latest.current_arrival_fields(arrivals(spark, source_dir), list(travellers.STAY_FIELDS)))


def build_traveller_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each traveller's visits in order, with the time since the stay before."""
    return travellers.build_traveller_trips(
        latest.current_arrival_fields(arrivals(spark, source_dir), list(travellers.STAY_FIELDS)))


def stay_survival_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per admission class, the share of travellers still in the country after each number of days."""
    from starmart.functions import yyyymmdd_to_date

    raw = arrivals(spark, source_dir)
    last_day = raw.select(F.max(yyyymmdd_to_date("dtadfile"))).scalar()
    return travellers.stay_survival_by_visa_type(
        latest.current_arrival_fields(raw, ["visatype", "arrdate", "depdate"]), last_day)


def publish_anonymous_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals in groups of at least ten travellers, rare combinations made coarser."""
    return travellers.publish_anonymous_fact(
        latest.current_arrival_fields(arrivals(spark, source_dir), list(travellers.GROUP_FIELDS)))[0]


def coding_changes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded columns whose values changed from one monthly file to the next, and by how much."""
    from starmart.plans.validation import coding_changes_by_month as changes

    return changes(arrivals(spark, source_dir))


def publish_checked_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in each month's delivery, hold back the bad ones, publish the corrected fact."""
    from starmart.plans.deliveries import take_in_deliveries

    return take_in_deliveries(arrivals(spark, source_dir), catalog.new_database(spark, "published"))
