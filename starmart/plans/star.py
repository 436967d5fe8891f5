"""Star joins and analysis over the fact and its seven dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_columns
from starmart.operators.lookups import lookup
from starmart.plans.model import FACT_COLUMNS
from starmart.plans.reports import arrivals_by_state

# Dimension columns added by decode_star: dimension -> (fact key, dim key, {column: output name}).
STAR_DECODES = {
    "dim_country": ("ctry_of_res_code", "country_code", {"country_name": "country_name"}),
    "dim_port": ("port_code", "port_code", {"port_name": "port_name"}),
    "dim_mode": ("mode_code", "mode_code", {"mode_name": "mode_name"}),
    "dim_state": ("dest_state_code", "state_code", {"state_name": "state_name"}),
    "dim_visa": ("visa_code", "visa_code", {"visa_name": "visa_name"}),
}

DATE_DECODE = {"week_of_year": "week_of_year", "day_of_year": "day_of_year", "day_of_week": "day_of_week",
               "quarter": "quarter"}
DEMOGRAPHICS_DECODE = {"medn_age": "medn_age", "total_pop": "total_pop", "foreign_born": "foreign_born"}


def decode_star(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame | None = None) -> DataFrame:
    """Every fact row with the names and attributes of all seven dimensions.

    A chain of left joins, each against a dimension reduced to one row per
    key, so the fact's row count is preserved. The code lists are small and
    are broadcast when their estimated size allows; ``dim_demographics``
    holds one row per state.

    The date dimension holds exactly the calendar of the fact's own arrival
    dates, so without a stored ``dim_date`` its attributes are computed from
    ``arrvl_dt`` in the projection: the same values as the join (a NULL date
    matches no row and gets NULLs), with no second scan of the records and
    no join whose size Spark could only estimate from the raw input.
    """
    out = fact
    for name, (fkey, dkey, take) in STAR_DECODES.items():
        out = lookup(out, dims[name], fkey, dkey, take)
    if dim_date is not None:
        out = lookup(out, dim_date, "arrvl_dt", "arrvl_dt", DATE_DECODE)
    else:
        cal = calendar_columns("arrvl_dt")
        out = out.withColumns({c: cal[c] for c in DATE_DECODE})
    out = lookup(out, dims["dim_demographics"], "dest_state_code", "state_code", DEMOGRAPHICS_DECODE)
    names = [c for _, (_, _, t) in STAR_DECODES.items() for c in t.values()]
    return out.select(*FACT_COLUMNS, *names, *DATE_DECODE.values(), *DEMOGRAPHICS_DECODE.values())


DEMOGRAPHIC_MEASURES = ("medn_age", "male_pop", "female_pop", "total_pop", "vet_cnt", "foreign_born",
                        "avg_hsehld_size")


def correlate_with_demographics(fact: DataFrame, dim_demographics: DataFrame) -> DataFrame:
    """Pearson r of arrivals per state with each demographic measure.

    Arrivals are counted per state first; the per-state rows are paired with
    the demographics (one row per state), and all seven correlations come
    from one aggregation of sums over the pairs. r is NULL with fewer than
    two states or a constant side.
    """
    per_state = arrivals_by_state(fact).where(F.col("dest_state_code").isNotNull())
    pairs = per_state.join(
        dim_demographics.withColumnRenamed("state_code", "dest_state_code"), "dest_state_code", "inner"
    )
    x = F.col("arrivals").cast("double")
    aggs = []
    for i, m in enumerate(DEMOGRAPHIC_MEASURES):
        y = F.col(m).cast("double")
        both = y.isNotNull()
        xv = F.when(both, x)
        aggs += [
            F.count(F.when(both, F.lit(1))).alias(f"n{i}"),
            F.covar_samp(xv, y).alias(f"c{i}"),
            F.stddev_samp(xv).alias(f"sx{i}"),
            F.stddev_samp(y).alias(f"sy{i}"),
        ]
    wide = pairs.agg(*aggs)
    rows = []
    for i, m in enumerate(DEMOGRAPHIC_MEASURES):
        n, c, sx, sy = (F.col(f"{p}{i}") for p in ("n", "c", "sx", "sy"))
        r = F.when((n >= 2) & (sx > 0) & (sy > 0), c / (sx * sy))
        rows.append(F.struct(F.lit(m).alias("measure"), n.cast("bigint").alias("states"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


DEFAULT_STAR_SQL = """
SELECT f.dest_state_code, s.state_name, COUNT(*) AS arrivals
FROM fact_immigration f
LEFT JOIN dim_state s ON f.dest_state_code = s.state_code
GROUP BY f.dest_state_code, s.state_name
"""


def run_sql_over_star(spark: SparkSession, tables: dict[str, DataFrame], sql: str | None = None) -> DataFrame:
    """Run SQL text with each table bound to its name as a temporary view.

    Views are plans, not copies: Catalyst still prunes columns and pushes
    filters of the analyst's statement down to the raw Parquet scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql or DEFAULT_STAR_SQL)
