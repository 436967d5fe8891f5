"""Readers of raw inputs, Parquet sinks, catalog tables, work folders."""

from starmart.sources.catalog import create_table, register_table, replace_partitions
from starmart.sources.storage import (
    checkpoint_df,
    is_complete_table,
    list_data_files,
    new_run_folder,
    path_exists,
    shared_root,
    write_parquet,
)
from starmart.sources.tables import (
    RAW_TABLES,
    normalise_header,
    read_delimited,
    read_documents,
    read_parquet,
    read_records,
    read_table,
    table_path,
)

__all__ = [
    "RAW_TABLES",
    "checkpoint_df",
    "create_table",
    "is_complete_table",
    "list_data_files",
    "new_run_folder",
    "normalise_header",
    "path_exists",
    "read_delimited",
    "read_documents",
    "read_parquet",
    "read_records",
    "read_table",
    "register_table",
    "replace_partitions",
    "shared_root",
    "table_path",
    "write_parquet",
]
