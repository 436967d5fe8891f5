"""Joins of facts or aggregates to code-list dimensions.

Code lists are small and fixed, so Spark broadcasts them once its size
estimate (from the Parquet footers) is under ``autoBroadcastJoinThreshold``;
when a list is larger the join falls back to a shuffle join, and adaptive
execution re-plans with the actual sizes. Nothing here forces a broadcast
of data whose size has not been checked.

Joins are left outer equi-joins on exact equality: NULL never matches NULL,
padded codes do not match unpadded ones, and a fact row never disappears
because its code is unknown. A dimension with repeated keys would multiply
rows, so lookups are reduced to one row per key first where the caller asks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(dim: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Reduce a lookup to one row per key (the greatest values win).

    A partial aggregate: each key's rows are combined before the shuffle.
    """
    if not value_cols:
        return dim.select(key).distinct()
    packed = F.max(F.struct(*[F.col(c) for c in value_cols])).alias("_v")
    return dim.groupBy(key).agg(packed).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def lookup(
    left: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    take: list[str] | dict[str, str],
    unique: bool = True,
) -> DataFrame:
    """Add ``take`` columns of ``dim`` to ``left`` by ``left_key = dim_key``.

    ``take`` maps dimension column to output name (a list keeps names).
    With ``unique`` the dimension is first reduced to one row per key, so
    the left row count is always preserved.
    """
    mapping = {c: c for c in take} if isinstance(take, list) else dict(take)
    d = one_per_key(dim, dim_key, list(mapping)) if unique else dim.select(dim_key, *mapping)
    rkey = f"__key_{dim_key}"
    d = d.select(F.col(dim_key).alias(rkey), *[F.col(c).alias(o) for c, o in mapping.items()])
    return left.join(d, left[left_key] == d[rkey], "left").drop(rkey)
