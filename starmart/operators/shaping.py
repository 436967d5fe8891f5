"""Typed tables from raw records, declared as data.

A table is declared as its required source fields and an ordered mapping of
output column to expression. ``shape`` compiles that declaration into one
filter and one projection, so Catalyst sees a single Filter + Project over
the scan: the null checks are pushed into the Parquet reader and only the
source columns the expressions use are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(fields: Sequence[str]) -> Column:
    """True when every named field is non-null (empty strings count as present)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f"`{f}`").isNotNull()
    return cond


def shape(df: DataFrame, columns: Mapping[str, Column], required: Sequence[str] = ()) -> DataFrame:
    """Keep rows with every ``required`` field present, then project ``columns`` in order."""
    kept = df.where(all_present(required)) if required else df
    return kept.select(*[expr.alias(name) for name, expr in columns.items()])


def rejected(df: DataFrame, required: Sequence[str], reason: Column) -> DataFrame:
    """Rows ``shape`` would drop, all source columns kept, with a reason column."""
    return df.where(~all_present(required)).withColumn("reject_reason", reason)
