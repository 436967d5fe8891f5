"""Quality checks of the stored warehouse, reported as rows.

Checks read the stored tables, never the raw inputs, and every check yields
a row whether it passed or failed. ``raise_on_failure`` turns a report into
an exception for pipelines that must stop on bad data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.profiling import profile_columns
from starmart.plans import model
from starmart.plans.warehouse import read_stored, table_folder
from starmart.sources import storage

REPORT_SCHEMA = "table_name string, check_name string, observed string, passed boolean"


class QualityCheckError(AssertionError):
    """Raised when a quality report holds a failed check."""


def _stored_schema(spark: SparkSession, root: str, name: str):
    folder = table_folder(root, name)
    if not storage.path_exists(spark, folder):
        return None
    try:
        return spark.read.parquet(folder).schema
    except Exception:  # an empty or unreadable folder has no schema to check
        return None


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen checks: row count >= 1 and the key column's type, per table.

    Row counts of all readable tables are computed in one job; type checks
    read only the stored schemas.
    """
    count_parts = []
    literal_rows = []
    for spec in model.WAREHOUSE:
        schema = _stored_schema(spark, root, spec.name)
        if schema is None:
            literal_rows.append((spec.name, "row_count", None, False))
            literal_rows.append((spec.name, "column_type", None, False))
            continue
        n = spark.read.parquet(table_folder(root, spec.name)).agg(F.count(F.lit(1)).alias("n"))
        count_parts.append(n.select(
            F.lit(spec.name).alias("table_name"), F.lit("row_count").alias("check_name"),
            F.col("n").cast("string").alias("observed"), (F.col("n") >= 1).alias("passed"),
        ))
        fields = {f.name: f.dataType.simpleString() for f in schema.fields}
        observed = fields.get(spec.checked_column)
        literal_rows.append((spec.name, "column_type", observed, observed == spec.checked_type))
    report = spark.createDataFrame(literal_rows, REPORT_SCHEMA)
    for part in count_parts:
        report = report.unionByName(part)
    return report


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise ``QualityCheckError`` listing failed checks; else return the report."""
    failed = report.where(~F.col("passed")).select("table_name", "check_name", "observed").collect()
    if failed:
        lines = ", ".join(f"{r.table_name}.{r.check_name} (observed {r.observed})" for r in failed)
        raise QualityCheckError(f"{len(failed)} quality check(s) failed: {lines}")
    return report


def reconcile_fact_counts(arrivals: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """Source rows must equal stored fact rows plus rejected records."""
    stored = stored_fact.select(F.count(F.lit(1))).scalar()
    src = arrivals.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(~model.accepted_condition()).alias("rejected_rows"),
    )
    out = src.select("source_rows", stored.alias("stored_rows"), "rejected_rows")
    diff = F.col("source_rows") - F.col("stored_rows") - F.col("rejected_rows")
    return out.select(
        "source_rows", "stored_rows", "rejected_rows", diff.alias("difference"), (diff == 0).alias("passed")
    )


def describe_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Data dictionary of the stored tables, in each table's defined column order."""
    from starmart.operators.profiling import describe_schema

    parts = [
        describe_schema(spark.read.parquet(table_folder(root, s.name)), s.name, list(s.columns))
        for s in model.WAREHOUSE
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Per column of each stored table: rows, NULLs and distinct values, to see what arrived."""
    parts = [profile_columns(read_stored(spark, root, s.name), s.name) for s in model.WAREHOUSE]
    return reduce(DataFrame.unionByName, parts)
