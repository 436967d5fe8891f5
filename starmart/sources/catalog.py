"""Partitioned Parquet tables in Spark's catalog.

A table is a name in the catalog, and each of its partitions a folder of
ordinary Parquet files. New rows of a partition are written to a folder of
their own first; then the catalog is pointed to it. A reader of
``spark.table(name)`` therefore gets a partition's old rows or its new ones,
never some of both, and partitions that a change does not touch keep their
files. A job stopped in between can be run again. Folders no longer in use
stay on disk for queries that still read them.

Other sessions see a change when they share the catalog (a Hive metastore,
for example); one that has read the table before needs ``REFRESH TABLE``.
A table takes one writer at a time.

Where readers must not see some partitions changed and others not yet, a
published table (``publish_partitions``) is a view: the next version is put
together beside it, unchanged partitions by their place, and the view then
turns to it in one step.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources import storage

NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _spec(partition: str) -> str:
    """``a=1/b=x`` as a partition clause."""
    pairs = (p.split("=", 1) for p in partition.split("/"))
    return "PARTITION (" + ", ".join(
        f"{_name(unquote(k))} = {'null' if v == NULL_VALUE else _quoted(unquote(v))}" for k, v in pairs) + ")"


def _partition(file: str, depth: int) -> str:
    """The ``a=1/b=2`` part of a data file's path."""
    return "/".join(file.split("/")[-depth - 1 : -1])


def register_table(spark: SparkSession, table: str, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Give a stored Parquet folder a name in the catalog; its partitions are found by their folders."""
    columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(map(_name, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION {_quoted(path)}")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def create_table(df: DataFrame, table: str, path: str, partition_by: tuple[str, ...]) -> None:
    """Store rows in a new folder, partitioned, and name it in the catalog."""
    with storage.files_side_by_side(df.sparkSession):
        storage.write_parquet(df, path, partition_by)
    register_table(df.sparkSession, table, path, df.schema, partition_by)


def new_database(spark: SparkSession, label: str) -> str:
    """A fresh database for one run of a job, its tables to be stored under the shared work folder."""
    name = f"starmart_{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {_quoted(storage.new_run_folder(spark, label))}")
    return name


def database_folder(spark: SparkSession, database: str) -> str:
    """Where a database keeps its tables."""
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as the catalog has it now, whichever session changed it last."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns that a table is partitioned by, in order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def replacement_folder(spark: SparkSession, table: str) -> str:
    """A fresh, not yet existing folder for new rows of a table's partitions."""
    location = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location")
    return f"{location}/_replaced/{uuid.uuid4().hex[:12]}"


def replace_partitions(df: DataFrame, table: str, whole: bool = False) -> None:
    """Replace the partitions that ``df`` holds rows for; with ``whole``, drop all others."""
    spark = df.sparkSession
    folder, columns = replacement_folder(spark, table), partition_columns(spark, table)
    with storage.files_side_by_side(spark):
        storage.write_parquet(df.select(*read_table(spark, table).columns), folder, columns)
    use_partitions(spark, table, folder, columns, whole)


def use_partitions(spark: SparkSession, table: str, folder: str, columns: list[str], whole: bool = False) -> None:
    """Point a table to the partitions stored in a folder; with ``whole``, drop all others."""
    new = {_partition(file, len(columns)) for file, _ in storage.list_data_files(spark, folder)}
    old = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for partition in sorted(new):
        place = f"LOCATION {_quoted(f'{folder}/{partition}')}"
        if partition in old:
            spark.sql(f"ALTER TABLE {table} {_spec(partition)} SET {place}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {_spec(partition)} {place}")
    for partition in sorted(old - new) if whole else ():
        spark.sql(f"ALTER TABLE {table} DROP {_spec(partition)}")


def store_partitions(df: DataFrame, path: str, partition_by: list[str]) -> dict[str, str]:
    """Write rows to a new folder under ``path`` and tell where each partition lies (``a=1/b=2``: its folder)."""
    spark, folder = df.sparkSession, f"{path}/{uuid.uuid4().hex[:12]}"
    with storage.files_side_by_side(spark):
        storage.write_parquet(df, folder, partition_by)
    names = {_partition(file, len(partition_by)) for file, _ in storage.list_data_files(spark, folder)}
    return {name: f"{folder}/{name}" for name in names if name}


def published_places(spark: SparkSession, view: str, depth: int) -> dict[str, str]:
    """Where the partitions of a published table lie; none before its first version."""
    files = read_table(spark, view).inputFiles() if spark.catalog.tableExists(view) else []
    return {_partition(file, depth): file.rsplit("/", 1)[0] for file in files}


def name_partitions(spark: SparkSession, view: str, path: str, schema: T.StructType, partition_by: list[str], places: dict[str, str]) -> str:
    """Make stored partitions a table of their own, named after the published table, and return its name."""
    version = uuid.uuid4().hex[:12]
    table = f"{view}_{version}"
    columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(map(_name, partition_by))}) "
              f"LOCATION {_quoted(f'{path}/{version}')}")
    if places:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
            f"{_spec(name)} LOCATION {_quoted(place)}" for name, place in sorted(places.items())))
    return table


def publish_partitions(spark: SparkSession, view: str, path: str, schema: T.StructType, partition_by: list[str], places: dict[str, str]) -> None:
    """Make stored partitions the published table, all at once; the first call creates it.

    Readers use the view's name. Earlier versions stay in the catalog under names
    of their own.
    """
    table = name_partitions(spark, view, path, schema, partition_by, places)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
