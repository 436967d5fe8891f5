"""Labels as they were on a day: each catalog issue holds until the next one.

An issue that carries a list replaces it as a whole, so a code it leaves out
has no label from then on. Later issues never change what earlier days show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import whole_number_text_to_int
from starmart.operators.codes import dated_entries, extract_code_labels
from starmart.plans import model

# Label columns of the decoded fact: the code's column, its list in the catalogs, and whether codes are numbers.
DATED_DECODES = {
    "country_label": ("ctry_of_res_code", "resctryl", True),
    "port_label": ("port_code", "portl", False),
    "mode_label": ("mode_code", "model", True),
    "state_label": ("dest_state_code", "destl", False),
    "visa_label": ("visa_code", "purpose", True),
}


def labels_in_force(catalogs: DataFrame) -> DataFrame:
    """Every list entry with the days it holds: from ``valid_from`` to before ``valid_to``, NULL for the latest issue."""
    entries = dated_entries(extract_code_labels(catalogs), catalogs)
    by_date = Window.partitionBy("list_name").orderBy("issued")
    issues = entries.select("list_name", "issued").distinct().withColumn("valid_to", F.lead("issued").over(by_date))
    return entries.join(issues, ["list_name", "issued"]).select(
        "list_name", "code", "label", F.col("issued").alias("valid_from"), "valid_to")


def decode_as_of_arrival(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """The fact with the labels in force on each arrival date; its row count is kept.

    A label is NULL where no issue was out yet, the issue did not list the code,
    or the code or date is missing. Of several labels for a code in one issue the
    greatest is taken. Each list is joined on the code, so Spark broadcasts it or
    shuffles by its actual size, and the dates are compared within the match.
    """
    out = fact
    for name, (column, list_name, is_number) in DATED_DECODES.items():
        code = whole_number_text_to_int("code") if is_number else F.col("code")
        held = labels.where(F.col("list_name") == list_name).groupBy(
            code.alias("_code"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        ).agg(F.max("label").alias(name))
        on_day = (F.col("arrvl_dt") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("arrvl_dt") < F.col("_to")))
        out = out.join(held, (F.col(column) == F.col("_code")) & on_day, "left").drop("_code", "_from", "_to")
    return out.select(*model.FACT_COLUMNS, *DATED_DECODES)
