"""Streaming jobs: deliveries land in several files, with a restart in between.

Each job runs once over the first deliveries, stops, and runs again from its
checkpoint after more files land; the stored result must equal the batch
result over all records.
"""

from __future__ import annotations

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from starmart.plans.current_records import read_current
from starmart.plans.reference_sql import (
    BUILD_FACT_IMMIGRATION,
    DELIVERY_QUALITY,
    MERGE_ARRIVAL_CORRECTIONS,
    PORT_DAILY_COUNTS,
)
from starmart.plans.warehouse import STORED_SCHEMAS
from starmart.sources import storage
from starmart.sources.tables import read_table
from starmart.streaming import arrivals as streaming

PARTS = 4


def land(spark, sf_dir, landing, parts):
    """Write the given delivery parts (quarters of the stored rows) as files, oldest first."""
    raw = read_table(spark, sf_dir, "arrivals").withColumn("_pos", F.monotonically_increasing_id())
    ordered = raw.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("_pos")) - 1)
    jvm_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    for p in parts:
        staged = f"{landing}/_staged{p:03d}"
        ordered.where(F.col("_part") == p).drop("_pos", "_part").coalesce(1).write.parquet(staged)
        # Publish the single data file under a delivery name, as a delivery system would.
        folder = jvm_fs.Path(staged)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for st in fs.listStatus(folder):
            if st.getPath().getName().endswith(".parquet"):
                fs.rename(st.getPath(), jvm_fs.Path(f"{landing}/delivery{p:03d}.parquet"))
        time.sleep(1.1)


@pytest.fixture()
def landing_pair(spark, sf_small, workdir):
    landing = f"{workdir}/landing"
    land(spark, sf_small, landing, [0, 1])
    return landing


def _run_twice(spark, sf_small, workdir, landing, job, table):
    ck = f"{workdir}/checkpoint"
    job(spark, f"{landing}/delivery*.parquet", table, ck)
    land(spark, sf_small, landing, [2, 3])
    job(spark, f"{landing}/delivery*.parquet", table, ck)
    # A third run with nothing new changes nothing.
    job(spark, f"{landing}/delivery*.parquet", table, ck)
    return table


def test_fact_ingest_survives_restart(spark, sf_small, workdir, landing_pair):
    table = _run_twice(spark, sf_small, workdir, landing_pair, streaming.ingest_fact, f"{workdir}/table")
    stored = spark.read.schema(STORED_SCHEMAS["fact_immigration"]).parquet(table)
    expected = duck(sf_small).execute(BUILD_FACT_IMMIGRATION).fetchall()
    assert_same_rows(stored.select(*STORED_SCHEMAS["fact_immigration"].names).collect(), expected, "ingest")


def test_port_daily_counts_survive_restart(spark, sf_small, workdir, database, landing_pair):
    table = _run_twice(spark, sf_small, workdir, landing_pair, streaming.port_daily_counts, f"{database}.streamed")
    expected = duck(sf_small).execute(PORT_DAILY_COUNTS).fetchall()
    got = read_current(spark, table).select("port_code", "arrvl_dt", "arrivals").collect()
    assert_same_rows(got, expected, "port counts")


def test_delivery_quality_survives_restart(spark, sf_small, workdir, database, landing_pair):
    table = _run_twice(spark, sf_small, workdir, landing_pair, streaming.delivery_quality, f"{database}.streamed")
    expected = duck(sf_small).execute(DELIVERY_QUALITY).fetchall()
    got = read_current(spark, table).select("dtadfile", "records", "rejected", "late_over_30").collect()
    assert_same_rows(got, expected, "delivery quality")


def test_current_records_survive_restart(spark, sf_small, workdir, database, landing_pair):
    table = _run_twice(spark, sf_small, workdir, landing_pair, streaming.current_records, f"{database}.streamed")
    expected = duck(sf_small).execute(MERGE_ARRIVAL_CORRECTIONS).fetchall()
    cols = read_table(spark, sf_small, "arrivals").columns
    assert_same_rows(read_current(spark, table).select(*cols).collect(), expected, "current records")


def test_small_files_are_taken_together(spark, workdir, database, landing_pair):
    streaming.port_daily_counts(spark, f"{landing_pair}/delivery*.parquet", f"{database}.streamed", f"{workdir}/checkpoint")
    batches = [name for name in storage.list_names(spark, f"{workdir}/checkpoint/commits") if name.isdigit()]
    assert len(batches) == 1


def test_running_ingest_picks_up_later_deliveries(spark, sf_small, workdir, landing_pair):
    table, ck = f"{workdir}/table", f"{workdir}/checkpoint"
    query = streaming.ingest_fact(spark, f"{landing_pair}/delivery*.parquet", table, ck, files_per_batch=2,
                                  processing_time="1 second")
    try:
        query.processAllAvailable()
        land(spark, sf_small, landing_pair, [2, 3])
        query.processAllAvailable()
    finally:
        query.stop()
    stored = spark.read.schema(STORED_SCHEMAS["fact_immigration"]).parquet(table)
    expected = duck(sf_small).execute(BUILD_FACT_IMMIGRATION).fetchall()
    assert_same_rows(stored.select(*STORED_SCHEMAS["fact_immigration"].names).collect(), expected, "running")
