"""Store the fact so that filters on a port and on an arrival date both skip most of it.

The rows are cut twice into parts of about equal size: first by ranges of
ports, then each of these by ranges of dates. Every resulting block is a file of
its own, whose stored smallest and largest values tell a reader whether to open
it. The cuts follow from the number of rows per port and day, which is small
whatever the size of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import model
from starmart.plans.warehouse import STORED_SCHEMAS
from starmart.sources import storage

SLICES = ("port_slice", "date_slice")


def _slices(fact: DataFrame) -> DataFrame:
    """The block of every port and day: at most the square root of the number of rows."""
    cells = fact.groupBy("port_code", "arrvl_dt").agg(F.count("*").alias("n"))

    def middle(partition_by: list[str], order_by: str, total: str):
        """Where the middle row of a value lies among all rows before and after it, from 0 to 1."""
        upto = Window.partitionBy(*partition_by).orderBy(F.col(order_by).asc_nulls_first())
        return (F.sum("n").over(upto) - F.col("n") / 2) / F.col(total)

    ports = cells.groupBy("port_code").agg(F.sum("n").alias("n")).withColumn("total", F.sum("n").over(Window.partitionBy()))
    blocks = F.floor(F.sqrt("total"))
    slices = F.greatest(F.lit(1), F.floor(F.sqrt(blocks)))
    ports = ports.select("port_code", "total", F.floor(middle([], "port_code", "total") * slices).alias("port_slice"),
                         (blocks - slices).alias("shared"))
    placed = cells.join(ports.withColumnRenamed("port_code", "_port"), F.col("port_code").eqNullSafe(F.col("_port"))).drop("_port")
    # A slice gets date ranges in proportion to its rows, one at least.
    days = placed.groupBy("port_slice", "arrvl_dt").agg(F.sum("n").alias("n"), F.first("total").alias("total"), F.first("shared").alias("shared"))
    days = days.withColumn("slice_total", F.sum("n").over(Window.partitionBy("port_slice")))
    ranges = F.greatest(F.lit(1), F.floor(F.col("shared") * F.col("slice_total") / F.col("total")))
    days = days.select(F.col("port_slice").alias("_slice"), F.col("arrvl_dt").alias("_day"),
                       F.floor(middle(["port_slice"], "arrvl_dt", "slice_total") * ranges).alias("date_slice"))
    same = (F.col("port_slice") == F.col("_slice")) & F.col("arrvl_dt").eqNullSafe(F.col("_day"))
    return placed.join(days, same).select(F.col("port_code").alias("_port"), F.col("arrvl_dt").alias("_day"), *SLICES)


def lay_out_fact(fact: DataFrame, path: str) -> None:
    """Write the fact in blocks of neighbouring ports and dates, one file each."""
    same = F.col("port_code").eqNullSafe(F.col("_port")) & F.col("arrvl_dt").eqNullSafe(F.col("_day"))
    rows = fact.join(_slices(fact), same).drop("_port", "_day")
    storage.write_parquet(rows.repartition(*SLICES), path, list(SLICES))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMAS["fact_immigration"]).parquet(path)


def read_laid_out(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact, columns in their defined order."""
    return _stored(spark, path).select(*model.FACT_COLUMNS)


def rows_to_read(spark: SparkSession, path: str) -> DataFrame:
    """Per port and per arrival date, its rows and those of all blocks that may hold it.

    A block may hold a value between its smallest and its largest. Running totals
    over both ends of all blocks give the sum for every value in one pass.
    """
    stored, result = _stored(spark, path), None
    for column in ("port_code", "arrvl_dt"):
        value = F.col(column).cast("string")
        blocks = stored.groupBy("_metadata.file_path").agg(F.min(value).alias("least"), F.max(value).alias("most"), F.count("*").alias("n"))
        steps = blocks.where("least is not null").select(F.inline(F.array(
            F.struct(F.col("least").alias("value"), F.lit(0).alias("phase"), F.col("n").alias("step"), F.lit(0).cast("long").alias("matching")),
            F.struct(F.col("most").alias("value"), F.lit(2).alias("phase"), (-F.col("n")).alias("step"), F.lit(0).cast("long").alias("matching")),
        )))
        asked = stored.where(F.col(column).isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("matching"))
        events = steps.unionByName(asked.select("value", F.lit(1).alias("phase"), F.lit(0).cast("long").alias("step"), "matching"))
        upto = Window.orderBy("value", "phase")
        part = events.select("*", F.sum("step").over(upto).alias("open")).where("phase = 1").select(
            F.lit(column).alias("filter_column"), F.col("value").alias("filter_value"),
            F.col("matching").alias("matching_rows"), F.col("open").alias("rows_to_read"))
        result = part if result is None else result.unionByName(part)
    return result
