"""Profiling and inspection operators that return ordinary DataFrames.

Each profile runs as one aggregation over its table: several null counts,
or several key checks, are fused into a single scan instead of one job
per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the table's row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def profile_nulls(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """NULL count of every column (NaN and blank strings are not NULL).

    One aggregate computes all counts and the row count; the single wide row
    is then turned into one row per column.
    """
    cols = list(columns or df.columns)
    return profile_nulls_of_views(df, [(table_name, None, {c: F.col(f"`{c}`") for c in cols})])


def profile_nulls_of_views(df: DataFrame, views: list[tuple[str, Column | None, dict[str, Column]]]) -> DataFrame:
    """NULL counts of several views of one table, from a single scan.

    Each view is ``(table_name, row_condition, {column: expression})``: the
    rows meeting the condition (all rows when it is None) and columns
    computed from them, such as a typed table built from raw records. All
    counts of all views come from one aggregation.
    """
    aggs, pairs = [], []
    for v, (name, cond, exprs) in enumerate(views):
        keep = F.lit(True) if cond is None else cond
        aggs.append(F.count_if(keep).alias(f"r{v}"))
        for i, (col_name, expr) in enumerate(exprs.items()):
            aggs.append(F.count_if(keep & expr.isNull()).alias(f"n{v}_{i}"))
            pairs.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(col_name).alias("column_name"),
                F.col(f"n{v}_{i}").alias("null_count"), F.col(f"r{v}").alias("row_count"),
            ))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def key_as_text(col: Column, data_type: T.DataType) -> Column:
    """A key value as text: dates as yyyy-MM-dd, numbers in decimal digits."""
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values occurring in more than one row; empty means the key is unique.

    NULL is a value (two NULL keys are the same key). Several key parts are
    joined with ``|``; a key that is NULL in every part is reported as NULL.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [key_as_text(F.col(k), types[k]) for k in keys]
    if len(parts) == 1:
        text = parts[0]
    else:
        all_null = F.coalesce(*[F.col(k) for k in keys]).isNull()
        text = F.when(~all_null, F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(F.lit(table_name).alias("table_name"), text.alias("key_value"), "occurrences")


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns, NULLs first)."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def describe_schema(df: DataFrame, table_name: str, column_order: list[str] | None = None) -> DataFrame:
    """One row per column: position, name, Spark's short type name, nullability.

    Reads no rows: the schema is known from the plan.
    """
    spark = df.sparkSession
    fields = {f.name: f for f in df.schema.fields}
    order = column_order or list(fields)
    rows = [
        (table_name, i + 1, name, fields[name].dataType.simpleString(), bool(fields[name].nullable))
        for i, name in enumerate(order)
        if name in fields
    ]
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def exact_duplicate_rows(df: DataFrame, report_cols: list[str]) -> DataFrame:
    """Groups of rows equal in every column (NULL = NULL, NaN = NaN), size >= 2.

    Rows are compared by the reported columns and two 64-bit hashes of all
    columns, so the shuffle carries these few values instead of whole rows.
    Hashing skips NULLs, so the second hash starts with where they are.
    """
    where_null = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns])
    rows = df.select(
        *report_cols,
        F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_hash"),
        F.xxhash64(where_null, *[F.col(f"`{c}`") for c in df.columns]).alias("_hash_with_nulls"),
    )
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return counted.select(*report_cols, "copies")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: the table's rows, the NULLs, and the distinct other values."""
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("null_count"),
                 F.count_distinct(F.col(c)).alias("distinct_values")).alias(c)
        for c in df.columns
    ])
    per_column = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.null_count"),
                                             F.col(f"`{c}`.distinct_values")) for c in df.columns]))
    return totals.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), per_column).select(
        "table_name", "column_name", "row_count", "null_count", "distinct_values")
