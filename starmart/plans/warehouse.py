"""Build, store, refresh, compact and check the arrival warehouse.

The warehouse is a root folder with one Parquet folder per table. The fact
and the date dimension are stored in ``year=/month=`` folders; the other
dimensions are unpartitioned. A table folder is complete when it holds
Spark's ``_SUCCESS`` marker, which the committer writes last. To change
stored tables while others read them, register them in a database of Spark's
catalog (``register_warehouse``) and read them by name.

Design notes for large inputs:

* The fact is written straight from the scan with no shuffle: the writer
  sorts each task's rows by (year, month) locally. Arrival files come in
  delivery order, so a task touches one or two months and writes one or two
  files. ``compact_partitions`` later merges small files per partition.
* ``dim_date`` is derived from the stored fact, reading only ``arrvl_dt``,
  rather than by scanning the raw records a second time.
* Row counts for the manifest are observed while the tables are written.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import to_int
from starmart.plans import dictionary, model
from starmart.sources import catalog, storage
from starmart.sources.tables import Sources, read_table

# Stored schemas, used to read tables back by column name (partition
# columns come back from folder names, so their types are fixed here).
STORED_SCHEMAS = {
    "fact_immigration": T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("ctry_of_res_code", T.IntegerType()),
        T.StructField("port_code", T.StringType()),
        T.StructField("mode_code", T.IntegerType()),
        T.StructField("dest_state_code", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("visa_code", T.IntegerType()),
        T.StructField("dob", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("visa_type", T.StringType()),
        T.StructField("arrvl_dt", T.DateType()),
        T.StructField("depart_dt", T.DateType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("arrvl_dt", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]),
}


def table_folder(root: str, name: str) -> str:
    """Folder of one table under a warehouse root."""
    return f"{root.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored warehouse table back, columns in their defined order."""
    path = table_folder(root, name)
    schema = STORED_SCHEMAS.get(name)
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    return df.select(*model.SPECS[name].columns)


def source_table(spark: SparkSession, source_dir: Sources, name: str) -> DataFrame:
    """A raw input table from the source folder, or from its own path and format."""
    return read_table(spark, source_dir, name)


def build_table(spark: SparkSession, source_dir: Sources, name: str, stored_root: str | None = None) -> DataFrame:
    """The rows of one warehouse table, built from the raw inputs.

    ``dim_date`` is built from the stored fact under ``stored_root`` when
    given, else from the raw records.
    """
    if name == "fact_immigration":
        return model.build_fact(source_table(spark, source_dir, "arrivals"))
    if name == "dim_date":
        if stored_root is not None:
            fact = read_stored(spark, stored_root, "fact_immigration")
        else:
            fact = model.build_fact(source_table(spark, source_dir, "arrivals"))
        return model.build_dim_date(fact)
    spec = model.SPECS[name]
    return model.DIMENSION_BUILDERS[name](source_table(spark, source_dir, spec.source))


def store_table(df: DataFrame, root: str, name: str, overwrite: bool = False, rebalance: bool = False,
                counted: bool = False) -> int | None:
    """Store one warehouse table under ``root``; refuses an existing folder.

    Each column's meaning and origin are stored with it (``plans.dictionary``).
    With ``counted``, rows are counted as they are written and their number is
    returned; see ``counting_session``.

    By default a partitioned table is written straight from its input tasks
    (no shuffle; each task writes one file per partition it holds). With
    ``rebalance`` the rows are first shuffled by the partition columns with
    Spark's adaptive rebalance, which splits large partitions and merges
    small ones into files near the advisory partition size: one full
    shuffle, in exchange for file sizes that no longer depend on the input
    layout.
    """
    spec = model.SPECS[name]
    if rebalance and spec.partition_by:
        df = df.hint("rebalance", *spec.partition_by)
    df, written = dictionary.documented(df, name), Observation()
    if counted:
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    storage.write_parquet(df, table_folder(root, name), list(spec.partition_by) or None, overwrite=overwrite)
    return written.get["rows"] if counted else None


def counting_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings, for writes that count their rows or need settings of their own.

    Spark cannot serialise a session that has observed a write, which some of its
    models need to do later on, so the caller's session is left out of it.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def manifest(spark: SparkSession, row_counts: dict[str, int]) -> DataFrame:
    """``(table_name, row_count)`` of the warehouse tables."""
    rows = [(s.name, row_counts[s.name]) for s in model.WAREHOUSE]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


QUARANTINE_TABLE = "quarantine_arrivals"


def store_quarantine(spark: SparkSession, source_dir: Sources, root: str) -> None:
    """Store the records the fact build rejects, with the reason, beside the fact."""
    rejected = model.rejected_records(source_table(spark, source_dir, "arrivals"))
    storage.write_parquet(rejected, table_folder(root, QUARANTINE_TABLE))


def build_warehouse(spark: SparkSession, source_dir: Sources, root: str, rebalance: bool = False,
                    quarantine: bool = False, parallel_writes: int = 4) -> DataFrame:
    """Build and store all eight tables under ``root``; return the manifest.

    Fails before writing anything if a table folder already exists. The
    fact is stored first; the date dimension (read from the stored fact)
    and the six other dimensions do not depend on each other, so up to
    ``parallel_writes`` of their jobs are submitted at once and their
    small stages overlap instead of queueing. ``rebalance`` shuffles the
    partitioned tables into evenly sized files; ``quarantine`` also stores
    the rejected records as ``quarantine_arrivals``.
    """
    existing = [s.name for s in model.WAREHOUSE if storage.path_exists(spark, table_folder(root, s.name))]
    if existing:
        raise FileExistsError(f"warehouse tables already exist under {root}: {', '.join(existing)}")
    first, rest, own = model.WAREHOUSE[0], model.WAREHOUSE[1:], counting_session(spark)
    rows = {}

    def store(name: str) -> None:
        table = build_table(own, source_dir, name, stored_root=root)
        rows[name] = store_table(table, root, name, rebalance=rebalance, counted=True)

    store(first.name)

    _run_all([lambda n=s.name: store(n) for s in rest], parallel_writes)
    if quarantine:
        store_quarantine(spark, source_dir, root)
    return manifest(spark, rows)


def _run_all(tasks: list, parallel: int) -> None:
    """Run independent Spark actions from a few threads; re-raise the first failure."""
    if parallel <= 1:
        for task in tasks:
            task()
        return
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def resume_warehouse_build(spark: SparkSession, source_dir: Sources, root: str, parallel_writes: int = 4) -> DataFrame:
    """Complete a build that stopped partway; return the manifest.

    Complete tables (with the success marker) are left untouched; a table
    folder without the marker was partly written and is replaced as a whole;
    missing tables are written, the fact first since the date dimension is
    read from it. Rerunning on a complete root writes nothing. Only tables
    found complete are read, to count their rows.
    """
    rows, own = {}, counting_session(spark)

    def store(name: str) -> None:
        folder = table_folder(root, name)
        if storage.is_complete_table(spark, folder):
            rows[name] = read_stored(spark, root, name).count()
            return
        partial = storage.path_exists(spark, folder)
        table = build_table(own, source_dir, name, stored_root=root)
        rows[name] = store_table(table, root, name, overwrite=partial, counted=True)

    first, rest = model.WAREHOUSE[0], model.WAREHOUSE[1:]
    store(first.name)
    _run_all([lambda n=s.name: store(n) for s in rest], parallel_writes)
    return manifest(spark, rows)


def register_warehouse(spark: SparkSession, root: str, database: str) -> None:
    """Name the tables stored under ``root`` in a database of the catalog, ready for SQL and for refreshes."""
    for spec in model.WAREHOUSE:
        path = table_folder(root, spec.name)
        if storage.is_complete_table(spark, path):
            schema = STORED_SCHEMAS.get(spec.name) or spark.read.parquet(path).schema
            catalog.register_table(spark, f"{database}.{spec.name}", path, schema, spec.partition_by)


def read_registered(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A warehouse table as the catalog has it now, columns in their defined order."""
    return catalog.read_table(spark, f"{database}.{name}").select(*model.SPECS[name].columns)


def refresh_fact_months(
    spark: SparkSession, delivery: DataFrame, all_arrivals: DataFrame, database: str
) -> list[tuple[int | None, int | None]]:
    """Load a delivery by rebuilding only the fact months it touches.

    The months are the (year, month) pairs of the delivery's records (a tiny
    distinct set, bounded by the calendar). A year or month that cannot be read
    is NULL and a partition of its own, as in the full build. Each touched month
    is rebuilt from every arrival record of that month and takes effect as a
    whole; other months keep their files. The date dimension is then rebuilt from
    the fact. Applying the same delivery again produces the same tables.
    """
    year, month = to_int("i94yr"), to_int("i94mon")
    months = [tuple(r) for r in delivery.select(year, month).distinct().collect()]
    if not months:
        return []
    touched = F.lit(False)
    for y, m in months:
        touched = touched | (year.eqNullSafe(F.lit(y)) & month.eqNullSafe(F.lit(m)))
    # Ranges on the stored numbers reach the scan; the exact condition follows.
    for name, values in (("i94yr", [y for y, _ in months]), ("i94mon", [m for _, m in months])):
        if None not in values:
            touched = touched & (F.col(name) > float(min(values) - 1)) & (F.col(name) < float(max(values) + 1))
    catalog.replace_partitions(model.build_fact(all_arrivals.where(touched)), f"{database}.fact_immigration")
    rebuild_dim_date(spark, database)
    return sorted(months, key=lambda k: tuple(-1 if v is None else v for v in k))


def rebuild_dim_date(spark: SparkSession, database: str) -> None:
    """Rebuild the date dimension from the fact."""
    dates = model.build_dim_date(read_registered(spark, database, "fact_immigration"))
    catalog.replace_partitions(dates, f"{database}.dim_date", whole=True)


def compact_partitions(spark: SparkSession, table: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite partitions of a catalog table into files near ``target_bytes``; return how many were rewritten.

    The number of files per partition comes from the sizes of its files, so a
    partition holding a third of the table is spread over many write tasks.
    Partitions that have no more files than planned are left alone; the others
    are shuffled and written once. A task holds few partitions and writes their
    files side by side, so its rows need no sorting in memory.
    """
    caller, spark = spark, counting_session(spark)
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 16)
    rows = catalog.read_table(spark, table)
    partition_by = catalog.partition_columns(spark, table)
    files = rows.select(*partition_by, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")).distinct()
    scattered = [
        (r.asDict(), n) for r in files.groupBy(*partition_by).agg(F.count("*").alias("_files"), F.sum("_size").alias("_size")).collect()
        if r["_files"] > (n := math.ceil(r["_size"] / target_bytes))
    ]
    if not scattered:
        return 0
    planned = F.coalesce(*(
        F.when(reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(of[c])) for c in partition_by)), n) for of, n in scattered
    ))
    # A partition's rows are spread over its planned files.
    spread = F.pmod(F.xxhash64(*rows.columns), planned)
    catalog.replace_partitions(
        rows.where(planned.isNotNull()).repartition(sum(n for _, n in scattered), *partition_by, spread), table
    )
    caller.catalog.refreshTable(table)
    return len(scattered)
