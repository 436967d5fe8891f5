"""Readers for the raw inputs of the arrival warehouse.

Raw inputs arrive either as Parquet tables (one file or folder per table
under a source folder) or as delimited text with a header. Both readers
leave every value as delivered: Parquet keeps its stored schema, delimited
text is read with every column as a string, so that padding and malformed
numbers survive until a typed projection decides what they mean.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw tables of the arrival warehouse, as delivered.
RAW_TABLES = (
    "arrivals",
    "city_demographics",
    "country_labels",
    "port_labels",
    "state_labels",
    "mode_labels",
    "visa_labels",
    "label_catalogs",
)


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table under a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Source:
    """Where one raw table lies and how it is stored: ``parquet`` or ``delimited`` text."""

    path: str
    format: str = "parquet"
    sep: str = ";"


# Either one folder of Parquet tables, or a source for each table by name.
Sources = str | Mapping[str, Source]


def read_table(spark: SparkSession, sources: Sources, name: str) -> DataFrame:
    """Read a raw table: Parquet with its stored schema, or delimited text as strings."""
    source = Source(table_path(sources, name)) if isinstance(sources, str) else sources[name]
    if source.format == "parquet":
        return spark.read.parquet(source.path)
    if source.format == "delimited":
        return normalise_header(read_delimited(spark, source.path, source.sep))
    raise ValueError(f"unknown format {source.format!r} for table {name}")


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet file or folder; with ``schema``, columns bind by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def normalise_header(df: DataFrame) -> DataFrame:
    """Rename columns to lower case with ``_`` for spaces and punctuation.

    Delimited files name columns for people (``State Code``, ``Foreign-born``);
    the model uses ``state_code``, ``foreign_born``. Only names change.
    """
    return df.withColumnsRenamed({c: re.sub(r"[^0-9a-z]+", "_", c.strip().lower()).strip("_") for c in df.columns})


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited text with a header, every column as a string.

    Padding is kept (no white-space trimming) and empty fields become NULL,
    so that a later typed projection sees exactly what the file holds.
    Columns are named from the header, never bound by position. Quoted
    fields may hold separators, line breaks and doubled quotes, so a file is
    read by one task; deliver large tables as several files or as Parquet.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_records(spark: SparkSession, path: str, fields: tuple[str, ...], folders: str = "", sep: str = ";",
                 multi_line: bool = True) -> DataFrame:
    """Read delimited records of known fields, malformed ones included.

    Returns the fields as strings, empty ones NULL; ``malformed``, a record's
    full text where it has too few or too many fields, else NULL; ``n_fields``,
    how many it has; ``file_name``; and the columns of ``folders`` (``"year int,
    month int"``), which ``column=value`` folders above the files give. Every
    record is returned once. A header with other names than ``fields`` is an
    error. Fields may hold quoted line breaks. One task reads each file that has
    such breaks; other files are split, and without ``multi_line`` all are.
    """
    if multi_line:
        files = _files_by_line_breaks(spark, path, sep)
        parts = [_records(spark, names, path, fields, folders, sep, broken) for broken, names in files.items() if names]
        return reduce(DataFrame.union, parts) if parts else _records(spark, path, None, fields, folders, sep, True)
    return _records(spark, path, None, fields, folders, sep, False)


def _files_by_line_breaks(spark: SparkSession, path: str, sep: str) -> dict[bool, list[str]]:
    """The files in which every line is a record (False), and those to be read whole (True)."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.regexp_replace("value", r"\r\z", "").alias("line"))
    closed = F.regexp_replace("line", f'(?s)(^|{sep})"(?:[^"]|"")*+"', "$1")
    # A quoted field left open, a carriage return within a line, or a line of nothing but blanks.
    broken = closed.rlike(f'(^|{sep})"') | F.col("line").contains("\r") | F.col("line").rlike(r"\A[\x00-\x20]+\z")
    files = {False: [], True: []}
    for r in lines.groupBy("file").agg(F.bool_or(broken).alias("broken")).collect():
        # Spark gives a file's place as a URI and takes a pattern.
        files[r["broken"]].append(re.sub(r"([][{}*?\\])", r"\\\1", unquote(r["file"])))
    return files


def _records(spark: SparkSession, files: str | list[str], base: str | None, fields: tuple[str, ...], folders: str, sep: str,
             multi_line: bool) -> DataFrame:
    schema = ", ".join([*(f"`{f}` string" for f in fields), "malformed string", *filter(None, [folders])])
    reader = spark.read.option("basePath", base) if base else spark.read
    rows = (
        reader.schema(schema).option("header", True).option("sep", sep).option("escape", '"')
        .option("multiLine", multi_line).option("enforceSchema", False).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "malformed").option("columnPruning", False).csv(files)
    )
    # Separators outside of quotes: a quoted field begins where a field can begin.
    bare = F.regexp_replace("malformed", f'(?s)(^|{sep})"(?:[^"]|"")*+"', "$1")
    n_fields = F.when(F.col("malformed").isNull(), len(fields)).otherwise(F.length(F.regexp_replace(bare, f"[^{sep}]", "")) + 1)
    return rows.select("*", n_fields.alias("n_fields"), F.col("_metadata.file_name").alias("file_name"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read text files whole, one row each, from ``issued=yyyy-mm-dd`` folders.

    Returns ``doc_id`` (a hash of the file's place), ``file_name``, ``issued`` and ``text``.
    """
    files = spark.read.schema("text string, issued date").text(path, wholetext=True)
    return files.select(F.xxhash64("_metadata.file_path").alias("doc_id"), F.col("_metadata.file_name").alias("file_name"),
                        "issued", "text")
