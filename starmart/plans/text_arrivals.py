"""Load monthly text files of arrival records into the fact.

The files lie in ``year=/month=`` folders. They are parsed once, into a work
table; the fact, the table of malformed records and the report follow from it.
Both tables are stored by month without sorting rows, which would spill where
a task reads a large part of the work table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import model
from starmart.plans.warehouse import read_stored, store_table, table_folder
from starmart.sources import storage
from starmart.sources.tables import read_records

# Arrival fields that hold text; all others are numbers.
TEXT_FIELDS = {
    "i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "dtaddto",
    "gender", "insnum", "airline", "fltno", "visatype",
}
MALFORMED_TABLE = "malformed_arrivals"


def typed_arrivals(records: DataFrame) -> DataFrame:
    """Arrival records read as text with their numbers as doubles; unreadable numbers are NULL."""
    return records.withColumns({c: F.col(c).try_cast(T.DoubleType()) for c in model.ARRIVAL_COLUMNS if c not in TEXT_FIELDS})


def load_arrivals_from_text(spark: SparkSession, path: str, root: str, multi_line: bool = True) -> DataFrame:
    """Store the fact of all monthly files under ``path``, and their malformed records beside it.

    Records with too few or too many fields go to ``malformed_arrivals``, with
    their file's name and their full text. Returns a row per month: its records;
    those too short and too long; those rejected for want of a destination state
    or a gender; and those in the stored fact. A well-formed record belongs to the
    month it names, which for a monthly file is that of its folder.
    """
    folder = storage.new_run_folder(spark, "parsed-arrivals")
    read_records(spark, path, model.ARRIVAL_COLUMNS, "year int, month int", multi_line=multi_line).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    whole = F.col("malformed").isNull()
    malformed = parsed.where(~whole).select("year", "month", "file_name", "n_fields", F.col("malformed").alias("text"))
    with storage.files_side_by_side(spark):
        storage.write_parquet(malformed, table_folder(root, MALFORMED_TABLE), ["year", "month"])
        store_table(model.build_fact(typed_arrivals(parsed.where(whole))), root, "fact_immigration")

    fields = len(model.ARRIVAL_COLUMNS)
    read = parsed.groupBy("year", "month").agg(
        F.count("*").alias("records"),
        F.count_if(~whole & (F.col("n_fields") < fields)).alias("too_short"),
        F.count_if(~whole & (F.col("n_fields") > fields)).alias("too_long"),
        F.count_if(whole & ~model.accepted_condition()).alias("rejected"),
    )
    stored = read_stored(spark, root, "fact_immigration").groupBy("year", "month").agg(F.count("*").alias("stored"))
    return read.join(stored, ["year", "month"], "left").select(
        "year", "month", "records", "too_short", "too_long", "rejected", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"))
