"""Stored warehouse behaviour: refusal to overwrite, resume, refresh, compaction, checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from helpers import assert_same_rows, duck
from starmart.plans import model, quality, warehouse
from starmart.plans.reference_sql import BUILD_FACT_IMMIGRATION, WAREHOUSE_ROW_COUNTS
from starmart.sources import catalog, storage
from starmart.sources.tables import read_table


def test_build_refuses_existing_tables(spark, sf_small, workdir):
    manifest = warehouse.build_warehouse(spark, sf_small, workdir)
    assert_same_rows(manifest.collect(), duck(sf_small).execute(WAREHOUSE_ROW_COUNTS).fetchall(), "manifest")
    before = storage.file_fingerprints(spark, workdir)
    with pytest.raises(FileExistsError):
        warehouse.build_warehouse(spark, sf_small, workdir)
    assert storage.file_fingerprints(spark, workdir) == before
    # A single table also refuses an existing folder.
    with pytest.raises(AnalysisException):
        warehouse.store_table(warehouse.build_table(spark, sf_small, "dim_visa"), workdir, "dim_visa")


def test_partitioned_fact_reads_back_in_defined_order(spark, sf_small, workdir):
    warehouse.build_warehouse(spark, sf_small, workdir)
    fact = warehouse.read_stored(spark, workdir, "fact_immigration")
    assert fact.columns == list(model.FACT_COLUMNS)
    assert dict(fact.dtypes)["year"] == "int"
    files = storage.list_data_files(spark, warehouse.table_folder(workdir, "fact_immigration"))
    assert all("/year=" in f and "/month=" in f for f, _ in files)


def test_resume_replaces_partial_table_and_keeps_complete_ones(spark, sf_small, workdir):
    for name in ("fact_immigration", "dim_country"):
        warehouse.store_table(warehouse.build_table(spark, sf_small, name), workdir, name)
    before = storage.file_fingerprints(spark, warehouse.table_folder(workdir, "fact_immigration"))
    # A demographics folder as a crashed writer leaves it: half the rows, no completion marker.
    half = read_table(spark, sf_small, "city_demographics").sample(fraction=0.5, seed=1)
    (model.build_dim_demographics(half).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(warehouse.table_folder(workdir, "dim_demographics")))
    assert not storage.is_complete_table(spark, warehouse.table_folder(workdir, "dim_demographics"))

    manifest = warehouse.resume_warehouse_build(spark, sf_small, workdir)
    expected = duck(sf_small).execute(WAREHOUSE_ROW_COUNTS).fetchall()
    assert_same_rows(manifest.collect(), expected, "resumed manifest")
    assert storage.file_fingerprints(spark, warehouse.table_folder(workdir, "fact_immigration")) == before
    # Running it again changes nothing.
    all_before = storage.file_fingerprints(spark, workdir)
    assert_same_rows(warehouse.resume_warehouse_build(spark, sf_small, workdir).collect(), expected, "again")
    assert storage.file_fingerprints(spark, workdir) == all_before


def first_load(spark, raw, database):
    """The fact and its dates from all but the late records, and the late ones."""
    early = F.col("dtadfile").isNull() | (F.col("dtadfile") <= F.lit("20161031"))
    root = catalog.database_folder(spark, database)
    warehouse.store_table(model.build_fact(raw.where(early)), root, "fact_immigration")
    warehouse.store_table(model.build_dim_date(warehouse.read_stored(spark, root, "fact_immigration")), root, "dim_date")
    warehouse.register_warehouse(spark, root, database)
    return raw.where(~early)


def test_refresh_replaces_only_touched_months(spark, sf_small, database):
    raw = read_table(spark, sf_small, "arrivals")
    delivery = first_load(spark, raw, database)
    fact = f"{database}.fact_immigration"
    before = set(spark.table(fact).inputFiles())
    other = spark.newSession()
    assert other.table(fact).count() < model.build_fact(raw).count()

    months = warehouse.refresh_fact_months(spark, delivery, raw, database)
    assert months
    expected = duck(sf_small).execute(BUILD_FACT_IMMIGRATION).fetchall()
    # Anyone who reads the table by name gets the new rows.
    assert_same_rows(spark.table(fact).select(*model.FACT_COLUMNS).collect(), expected, "refreshed")
    other.catalog.refreshTable(fact)
    assert_same_rows(other.table(fact).select(*model.FACT_COLUMNS).collect(), expected, "another session")
    touched = {f"year={y}/month={m}" for y, m in months}
    kept = {file for file in before if "/".join(file.split("/")[-3:-1]) not in touched}
    assert kept and kept == before & set(spark.table(fact).inputFiles())
    # The same delivery again changes no row.
    warehouse.refresh_fact_months(spark, delivery, raw, database)
    assert_same_rows(warehouse.read_registered(spark, database, "fact_immigration").collect(), expected, "twice")
    dim_dates = warehouse.read_registered(spark, database, "dim_date").count()
    assert dim_dates == model.build_fact(raw).select("arrvl_dt").distinct().count()


def test_compaction_keeps_rows_and_reduces_files(spark, sf_small, database):
    root, table = catalog.database_folder(spark, database), f"{database}.fact_immigration"
    fact = warehouse.build_table(spark, sf_small, "fact_immigration").repartition(16)
    warehouse.store_table(fact, root, "fact_immigration")
    warehouse.register_warehouse(spark, root, database)
    months = warehouse.compact_partitions(spark, table)
    files = spark.table(table).inputFiles()
    assert len(files) == months == fact.select("year", "month").distinct().count()
    expected = duck(sf_small).execute(BUILD_FACT_IMMIGRATION).fetchall()
    assert_same_rows(warehouse.read_registered(spark, database, "fact_immigration").collect(), expected, "compacted")
    # Compact partitions are left alone; large ones are spread over several files.
    assert warehouse.compact_partitions(spark, table) == 0
    assert sorted(spark.table(table).inputFiles()) == sorted(files)


def test_compaction_does_not_sort_its_rows(spark, sf_small, database, monkeypatch):
    root, written = catalog.database_folder(spark, database), []
    warehouse.store_table(warehouse.build_table(spark, sf_small, "fact_immigration").repartition(4), root, "fact_immigration")
    warehouse.register_warehouse(spark, root, database)
    monkeypatch.setattr(catalog, "replace_partitions", lambda df, table: written.append(df.sparkSession))
    warehouse.compact_partitions(spark, f"{database}.fact_immigration")
    # Spark sorts the rows of a partitioned write unless it may hold several files open.
    assert int(written[0].conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0


def test_quality_checks_report_failures(spark, sf_small, workdir):
    warehouse.build_warehouse(spark, sf_small, workdir)
    report = quality.run_quality_checks(spark, workdir)
    rows = report.collect()
    assert len(rows) == 16 and all(r.passed for r in rows)
    quality.raise_on_failure(report)

    # Damage: an empty lookup and a lookup with the key stored as text.
    damaged = storage.new_run_folder(spark, "damaged")
    warehouse.build_warehouse(spark, sf_small, damaged)
    empty = spark.read.parquet(warehouse.table_folder(workdir, "dim_visa")).limit(0)
    empty.write.mode("overwrite").parquet(warehouse.table_folder(damaged, "dim_visa"))
    retyped = spark.read.parquet(warehouse.table_folder(workdir, "dim_mode"))
    retyped.withColumn("mode_code", F.col("mode_code").cast("string")).write.mode("overwrite").parquet(
        warehouse.table_folder(damaged, "dim_mode"))
    failed = {(r.table_name, r.check_name): r.observed for r in quality.run_quality_checks(spark, damaged).collect()
              if not r.passed}
    assert failed == {("dim_visa", "row_count"): "0", ("dim_mode", "column_type"): "string"}
    with pytest.raises(quality.QualityCheckError):
        quality.raise_on_failure(quality.run_quality_checks(spark, damaged))


def test_missing_table_yields_failed_rows(spark, sf_small, workdir):
    warehouse.store_table(warehouse.build_table(spark, sf_small, "dim_port"), workdir, "dim_port")
    rows = quality.run_quality_checks(spark, workdir).collect()
    assert len(rows) == 16
    assert {r.table_name for r in rows if r.passed} == {"dim_port"}


def test_reconcile_detects_a_missing_row(spark, sf_small, workdir):
    raw = read_table(spark, sf_small, "arrivals")
    fact = model.build_fact(raw)
    ok = quality.reconcile_fact_counts(raw, fact).collect()[0]
    assert ok.passed and ok.difference == 0
    short = fact.limit(fact.count() - 1)
    bad = quality.reconcile_fact_counts(raw, short).collect()[0]
    assert not bad.passed and bad.difference == 1


def test_refresh_keeps_unreadable_months(spark, sf_small, database):
    # Some months are made unreadable for the test.
    raw = read_table(spark, sf_small, "arrivals").withColumn(
        "i94mon", F.when(F.col("cicid") % 9 == 0, float("nan")).otherwise(F.col("i94mon"))
    )
    warehouse.refresh_fact_months(spark, first_load(spark, raw, database), raw, database)
    stored = warehouse.read_registered(spark, database, "fact_immigration")
    assert_same_rows(stored.collect(), [tuple(r) for r in model.build_fact(raw).collect()], "refreshed")


def test_overwrite_replaces_all_partitions_in_dynamic_mode(spark, workdir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        storage.write_parquet(spark.range(4).selectExpr("id", "id as part"), f"{workdir}/_t", ["part"])
        storage.write_parquet(spark.range(2).selectExpr("id", "id as part"), f"{workdir}/_t", ["part"], overwrite=True)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(f"{workdir}/_t").count() == 2
    assert len(storage.list_data_files(spark, f"{workdir}/_t")) == 2


def test_rows_are_counted_while_written(spark, sf_small, workdir, monkeypatch):
    own = warehouse.counting_session(spark)
    assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    fact = model.build_fact(read_table(own, sf_small, "arrivals"))
    assert warehouse.store_table(fact.limit(0), f"{workdir}/empty", "fact_immigration", counted=True) == 0
    assert warehouse.store_table(fact, workdir, "fact_immigration", counted=True) == fact.count()
    # A build reads back the fact alone, for its dates.
    read = []
    monkeypatch.setattr(warehouse, "read_stored", lambda s, r, n, f=warehouse.read_stored: read.append(n) or f(s, r, n))
    warehouse.build_warehouse(spark, sf_small, f"{workdir}/whole").collect()
    assert read == ["fact_immigration"]


def test_dashboard_refresh_rewrites_only_touched_months(spark, sf_small, workdir, database):
    from starmart.plans.dashboard import read_dashboard, refresh_dashboard, store_dashboard
    from starmart.plans.reference_sql import DAILY_PORT_DASHBOARD

    raw = read_table(spark, sf_small, "arrivals")
    ports = read_table(spark, sf_small, "port_labels")
    early = F.col("dtadfile").isNull() | (F.col("dtadfile") <= F.lit("20160930"))
    table = f"{database}.dashboard"
    store_dashboard(model.build_fact(raw.where(early)), ports, table, workdir)
    before = set(spark.table(table).inputFiles())
    months = refresh_dashboard(model.build_fact(raw), model.build_fact(raw.where(~early)), ports, table)
    expected = duck(sf_small).execute(DAILY_PORT_DASHBOARD).fetchall()
    assert_same_rows(read_dashboard(spark, table).collect(), expected, "dashboard")
    touched = {f"year={m // 100}/month={m % 100}" for m in months}
    kept = {file for file in before if "/".join(file.split("/")[-3:-1]) not in touched}
    assert kept == before & set(spark.table(table).inputFiles())


def test_rebalanced_build_stores_the_same_rows(spark, sf_small, workdir):
    manifest = warehouse.build_warehouse(spark, sf_small, workdir, rebalance=True)
    assert_same_rows(manifest.collect(), duck(sf_small).execute(WAREHOUSE_ROW_COUNTS).fetchall(), "manifest")
    expected = duck(sf_small).execute(BUILD_FACT_IMMIGRATION).fetchall()
    assert_same_rows(warehouse.read_stored(spark, workdir, "fact_immigration").collect(), expected, "fact")
    plan = model.build_fact(read_table(spark, sf_small, "arrivals")).hint("rebalance", "year", "month")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan._jdf.queryExecution().executedPlan().toString()


def test_quarantine_beside_the_fact_accounts_for_every_record(spark, sf_small, workdir):
    manifest = {r.table_name: r.row_count for r in
                warehouse.build_warehouse(spark, sf_small, workdir, quarantine=True).collect()}
    quarantined = spark.read.parquet(warehouse.table_folder(workdir, warehouse.QUARANTINE_TABLE))
    source = read_table(spark, sf_small, "arrivals").count()
    assert manifest["fact_immigration"] + quarantined.count() == source
    assert set(quarantined.columns) == set(model.ARRIVAL_COLUMNS) | {"reject_reason"}
