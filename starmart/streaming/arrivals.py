"""Structured Streaming jobs over arrival deliveries.

Deliveries land as Parquet files in a folder. Every job reads them with the
file stream source (oldest files first, as many per micro-batch as make up its
size, or a given number), keeps its progress in a checkpoint folder, and can be stopped and restarted at
any point: on restart it resumes after the last committed batch, and a
batch that was running when the job stopped is replayed with the same
files. Each sink is written so that a replayed batch changes nothing:

* the fact is appended through Spark's file sink, which commits each batch
  once in its own log (exactly once per batch);
* running counts are kept in Spark's state store; each batch's updated
  counts replace those of a catalog table through a keyed upsert, and counts
  only grow, so the greater count always wins;
* current records are upserted by id into a catalog table with the version
  ranking, so an older version never replaces a newer one, whatever the batch
  order.

No watermark drops records for lateness: the state of the counts grows with
the number of (port, day) or delivery-day keys, which the calendar and the
code lists bound, not with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import sas_days_to_date, yyyymmdd_to_date
from starmart.plans import model
from starmart.plans.current_records import read_current, upsert, upsert_current_records
from starmart.sources import catalog, storage


#: Bytes of files in one micro-batch. Every batch costs a merge, so small files are taken together.
BATCH_BYTES = 1 << 30


def stream_source(spark: SparkSession, path: str, files_per_batch: int | None = None, schema=None) -> DataFrame:
    """Stream the Parquet files landing under ``path``, oldest first.

    ``path`` is a landing folder, a pattern, or a single file (watched as a
    one-file pattern, since the file source needs a folder or a pattern).
    A micro-batch takes about ``BATCH_BYTES`` of files, or ``files_per_batch``
    files. Without ``schema`` the schema is read from the files already landed;
    pass it to start watching a folder that is still empty.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    watched = path
    if storage.is_file(spark, path):
        watched = path[:-1] + f"[{path[-1]}]"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", False)
        .parquet(watched)
    )


def _start(writer, processing_time: str | None, path: str | None = None):
    """Start a stream: drain what has landed and stop, or keep running.

    Without ``processing_time`` the query processes every file present at
    start (in as many batches as the batch size needs) and this call waits
    for it to finish; run it again, for example from a daily scheduler, to
    load later files. With ``processing_time`` (such as ``"5 minutes"``) the
    query keeps running and is returned to the caller.
    """
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    if processing_time:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_fact(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                files_per_batch: int | None = None, processing_time: str | None = None):
    """Append every delivered record that passes the fact filter to the fact."""
    records = stream_source(spark, source, files_per_batch)
    fact = model.build_fact(records)
    writer = (
        fact.writeStream.format("parquet")
        .partitionBy(*model.FACT_PARTITIONS)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, processing_time, fact_path)


def _month_of(day) -> dict:
    """Partitions by calendar month, as ``yyyymm`` numbers."""
    return {"month": F.year(day) * 100 + F.month(day)}


def _upsert_counts(counts: DataFrame, table: str, checkpoint: str, keys: list[str], grows: str, partition_by: dict,
                   processing_time: str | None):
    """Keep running counts in the state store and upsert each batch's changes."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, keys, [F.col(grows)], partition_by)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, processing_time)


def port_daily_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      files_per_batch: int | None = None, processing_time: str | None = None):
    """Running arrivals per (port, arrival day), late records included."""
    fact = model.build_fact(stream_source(spark, source, files_per_batch))
    counts = (
        fact.where(F.col("port_code").isNotNull() & F.col("arrvl_dt").isNotNull())
        .groupBy("port_code", "arrvl_dt")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    return _upsert_counts(counts, table, checkpoint, ["port_code", "arrvl_dt"], "arrivals", _month_of("arrvl_dt"),
                          processing_time)


def delivery_quality(spark: SparkSession, source: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None, processing_time: str | None = None):
    """Per delivery day: records received, records the fact rejects, late records."""
    records = stream_source(spark, source, files_per_batch)
    lag = F.datediff(yyyymmdd_to_date("dtadfile"), sas_days_to_date("arrdate"))
    counts = records.groupBy("dtadfile").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~model.accepted_condition()).alias("rejected"),
        F.count_if(lag > 30).alias("late_over_30"),
    )
    return _upsert_counts(counts, table, checkpoint, ["dtadfile"], "records", _month_of(yyyymmdd_to_date("dtadfile")),
                          processing_time)


def current_records(spark: SparkSession, source: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None, processing_time: str | None = None):
    """Upsert each batch of delivered records into the current-records table."""
    records = stream_source(spark, source, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current_records(batch, table)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, processing_time)


# --------------------------------------------------------------------------
# Jobs over a source folder of raw tables: stream its arrival records.
# --------------------------------------------------------------------------

def _work(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new catalog table and a checkpoint folder."""
    return f"{catalog.new_database(spark, label)}.streamed", f"{storage.new_run_folder(spark, label)}/checkpoint"


def stream_fact_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the arrival records into a new partitioned fact and return it read back."""
    from starmart.plans.warehouse import STORED_SCHEMAS

    run = storage.new_run_folder(spark, "stream-fact")
    ingest_fact(spark, f"{source_dir.rstrip('/')}/arrivals.parquet", f"{run}/table", f"{run}/checkpoint")
    return spark.read.schema(STORED_SCHEMAS["fact_immigration"]).parquet(f"{run}/table").select(*model.FACT_COLUMNS)


def stream_port_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the arrival records into running (port, day) counts; return the stored counts."""
    table, ck = _work(spark, "port_days")
    port_daily_counts(spark, f"{source_dir.rstrip('/')}/arrivals.parquet", table, ck)
    return read_current(spark, table).select("port_code", "arrvl_dt", "arrivals")


def stream_delivery_quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the arrival records into per-delivery-day quality counts; return them."""
    table, ck = _work(spark, "deliveries")
    delivery_quality(spark, f"{source_dir.rstrip('/')}/arrivals.parquet", table, ck)
    return read_current(spark, table).select("dtadfile", "records", "rejected", "late_over_30")


def stream_current_records_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the arrival records into the current-records table; return it read back."""
    table, ck = _work(spark, "current")
    current_records(spark, f"{source_dir.rstrip('/')}/arrivals.parquet", table, ck)
    return read_current(spark, table).select(*model.ARRIVAL_COLUMNS)
