"""Parquet sinks, file listings and run folders.

Stored tables are plain Parquet folders. A completed write leaves Spark's
``_SUCCESS`` marker in the table folder; a folder without it was left by a
write that stopped partway. Writers refuse to replace an existing table
unless asked to, so a rerun never silently doubles or damages data.

Scratch and work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never in a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


# --------------------------------------------------------------------------
# File system access (Hadoop FileSystem of the session, so HDFS, object
# stores and local paths all work the same way).
# --------------------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing file (not a folder)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds the marker of a finished write."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def file_fingerprints(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Size and modification time (milliseconds) of all data files under a folder.

    Hidden files and folders (names starting with ``_`` or ``.``) are skipped,
    as Spark's readers skip them. Only file metadata reaches the driver.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return {}
    out = {}
    # Hidden names count below the table only, not in the folders above it.
    above = len(str(fs.makeQualified(p).toUri().getPath()))
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        rel = "/" + str(st.getPath().toUri().getPath())[above:].lstrip("/")
        if "/_" in rel or "/." in rel:
            continue
        out[str(st.getPath().toString())] = (int(st.getLen()), int(st.getModificationTime()))
    return out


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """All data files under a folder (recursively) with their sizes in bytes."""
    return [(file, size) for file, (size, _) in file_fingerprints(spark, path).items()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists (never overwrites)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text``."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


# --------------------------------------------------------------------------
# Work folders.
# --------------------------------------------------------------------------

def shared_root(spark: SparkSession) -> str:
    """The shared folder for work tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    can reach. In local mode, where the local disk is the shared disk, a
    missing setting is filled with a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors (for example on HDFS or an object store)"
        )
    root = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{shared_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code."""
    return path[len("file:"):] if path.startswith("file:") else path


# --------------------------------------------------------------------------
# Writers.
# --------------------------------------------------------------------------

def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] | None = None,
    overwrite: bool = False,
) -> None:
    """Store a table as Parquet, optionally in ``col=value`` folders.

    By default the write fails when the target folder already exists. An
    overwrite replaces the whole table, whatever the session's overwrite mode.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: Files that a task writes side by side; rows of further partitions are sorted.
OPEN_FILES = 32


@contextmanager
def files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within, a task that writes few partitions keeps their files open instead of sorting its rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_df(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)
