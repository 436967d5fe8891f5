"""Stored tables that keep one current row per key, for any table size.

The rows lie in partitions that follow from their keys: blocks of record ids,
or months. An upsert reads and rewrites only the partitions that its rows
belong to, and new records come with new ids, so the work follows the delivery
and not the table.

The winner of a key is the row with the greatest ranking, which follows from
the row itself. Applying the same rows again, or in another order or batch
split, cannot change the table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.latest import REPEATED, arrival_version_rank, greatest_rows, latest_per_key
from starmart.sources import catalog, storage

#: Record ids in one partition of a table of arrival records.
ID_BLOCK = 10_000_000


def by_record_id() -> dict[str, Column]:
    """Partitions of arrival records: blocks of their ids."""
    return {"id_block": F.floor(F.col("cicid") / ID_BLOCK).cast("long")}


def upsert(updates: DataFrame, table: str, keys: list[str], rank: list[Column], partition_by: Mapping[str, Column],
           few_repeat: bool = False) -> None:
    """Merge rows into a catalog table, which the first call creates; the greatest rank wins per key.

    ``partition_by`` names a column for each partition key and how it follows
    from a row's keys. Its values must be numbers or dates. With ``few_repeat``, for
    wide rows whose keys mostly come once, only rows that may share a key are shuffled.
    """
    spark, parts = updates.sparkSession, list(partition_by)
    rows = updates.withColumns(dict(partition_by))
    exists = spark.catalog.tableExists(table)
    if exists:
        touched = [reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(v)) for c, v in r.asDict().items()))
                   for r in rows.select(*parts).distinct().collect()]
        if not touched:
            return
        stored = catalog.read_table(spark, table).where(reduce(or_, touched))
        rows = stored.unionByName(rows).select(*rows.columns)
    else:
        database, _, name = table.rpartition(".")
        folder = f"{catalog.database_folder(spark, database or spark.catalog.currentDatabase())}/{name}"
        first = rows.where("false") if few_repeat else greatest_rows(rows, keys, rank)
        catalog.create_table(first, table, folder, tuple(parts))
    if few_repeat:
        _replace_by_latest(rows, table, keys, rank, parts)
    elif exists:
        catalog.replace_partitions(greatest_rows(rows, keys, rank), table)


def _replace_by_latest(rows: DataFrame, table: str, keys: list[str], rank: list[Column], parts: list[str]) -> None:
    """Replace the partitions of these rows by the greatest row of each key.

    One pass stores all rows: those with a key of their own where they stay, the
    others beside them. Only the others are read again, and their winners are added.
    What was set aside stays on disk, as replaced partitions do.
    """
    spark = rows.sparkSession
    folder = catalog.replacement_folder(spark, table)
    place = f"{folder}/{REPEATED}=false"

    def set_aside(marked: DataFrame) -> DataFrame:
        storage.write_parquet(marked, folder, [REPEATED, *parts])
        return spark.read.schema(marked.schema).parquet(folder).where(REPEATED)

    with storage.files_side_by_side(spark):
        latest_per_key(rows, keys, rank, set_aside=set_aside).write.mode("append").partitionBy(*parts).parquet(place)
    catalog.use_partitions(spark, table, place, parts)


def upsert_current_records(arrivals: DataFrame, table: str) -> None:
    """Merge arrival records into the current-records table keyed by ``cicid``."""
    upsert(arrivals, table, ["cicid"], arrival_version_rank(arrivals.columns), by_record_id(), few_repeat=True)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a stored table: one per key."""
    return catalog.read_table(spark, table)
