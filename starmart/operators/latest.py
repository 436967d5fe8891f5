"""Keep one current version per record id.

A record id can be delivered several times: exact copies, and corrections
that fill in or change fields. The current version is chosen by an ordering
key, and the choice is a plain ``max`` over a struct, which Spark computes
as a partial aggregate: every task reduces its rows to one candidate per id
before the shuffle, so a hot id never ships all its versions to one task,
and applying the same rows again (in any order or batch split) cannot
change the winner.

Most ids come once. Only their hashes are shuffled to find that out; the rows
themselves stay where they lie, and only those that may share an id meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import yyyymmdd_to_date


#: Numbers of 64 marks each that tell which keys may come more than once.
MARK_WORDS = 1 << 20
#: Hashes a task packs at once, and the ranges of hashes that are compared each by itself.
PACKED_HASHES = 1 << 20
HASH_RANGES = 512
#: Tells, in rows handed to ``set_aside``, those that may share their keys.
REPEATED = "repeated"


def null_count(columns: list[str]) -> Column:
    """Number of NULL fields among ``columns`` in a row."""
    return sum((F.col(f"`{c}`").isNull().cast("int") for c in columns), F.lit(0))


def arrival_version_rank(columns: list[str]) -> list[Column]:
    """Ordering of arrival record versions, greatest is current.

    1. latest delivery date (``dtadfile`` as ``yyyyMMdd``; NULL or unreadable
       is earliest),
    2. fewest NULL fields,
    3. greatest row comparing the columns in stored order, NULL lowest.
    """
    return [
        yyyymmdd_to_date("dtadfile").alias("_delivered"),
        (-null_count(columns)).alias("_filled"),
    ]


def repeated_hashes(hashes: DataFrame) -> DataFrame:
    """The values that come more than once in ``_hash``, the only column, a long that is never null.

    Tasks pack their hashes into one row per range, 8 bytes each, and sort them
    as arrays. That takes a fraction of the memory that a count per value does,
    so nothing spills. However often a value comes, a task packs it at most twice at once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 2))
            ranges, first = np.unique(values // (2**63 // (HASH_RANGES // 2)), return_index=True)
            parts = [part.tobytes() for part in np.split(values, first[1:])]
            return pa.RecordBatch.from_arrays([pa.array(ranges, pa.int64()), pa.array(parts, pa.binary())], ["range", "hashes"])

        for batch in batches:
            held.append(batch.column(0).to_numpy())
            size += batch.num_rows
            if size >= PACKED_HASHES:
                yield packed()
                held, size = [], 0
        if size:
            yield packed()

    def repeated(rows: pa.Table) -> pa.Table:
        values = np.sort(np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.int64))
        return pa.table({"_hash": np.unique(values[1:][values[1:] == values[:-1]])})

    return hashes.mapInArrow(pack, "range long, hashes binary").groupBy("range").applyInArrow(repeated, "_hash long")


def settle_repeats(df: DataFrame, keys: list[str], settle: Callable[[DataFrame], DataFrame], columns: list[str] | None = None,
                   set_aside: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df`` with ``settle`` applied to the rows that may share their keys with another row.

    Keys are compared by their hashes. A broadcast table of marks, whose size is
    bounded, then tells the rows apart where they lie. Where marks collide, a few
    rows with keys of their own go through ``settle`` too, which must keep them.
    ``columns`` are those to return; only these are read of the other rows.

    A caller that stores the rows anyway can have them read once instead of twice:
    ``set_aside`` gets all of them with the column ``repeated``, stores them, and returns
    those where it is true. Then only these come back settled.
    """
    columns = columns or df.columns
    hashed = F.xxhash64(*[F.col(f"`{k}`") for k in keys]).alias("_hash")
    word = F.pmod(F.shiftright("_hash", 6), F.lit(MARK_WORDS)).alias("_word")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("_hash", F.lit(64)).cast("int"))
    marks = F.broadcast(repeated_hashes(df.select(hashed)).groupBy(word).agg(F.bit_or(mark).alias("_marks")))
    told = df.select("*", hashed).select("*", word).join(marks, "_word", "left")
    shared = F.coalesce(F.col("_marks").bitwiseAND(mark) != 0, F.lit(False))
    names, whole = [F.col(f"`{c}`") for c in columns], [F.col(f"`{c}`") for c in df.columns]
    if set_aside:
        return settle(set_aside(told.select(*whole, shared.alias(REPEATED))).select(*whole)).select(*names)
    return told.where(~shared).select(*names).unionByName(
        settle(told.where(shared).select(*whole)).select(*names))


def greatest_rows(df: DataFrame, keys: list[str], rank: list[Column]) -> DataFrame:
    """One row per key: the greatest by rank, then by the columns in order."""
    packed = F.struct(*rank, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"))
    best = df.groupBy(*[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.max(packed).alias("_best"))
    return best.select("_best._row.*")


def latest_per_key(df: DataFrame, keys: list[str], rank: list[Column], columns: list[str] | None = None,
                   set_aside: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``greatest_rows`` for tables of wide rows in which most keys come once; for the options see ``settle_repeats``."""
    return settle_repeats(df, keys, lambda rows: greatest_rows(rows, keys, rank), columns, set_aside)


def current_arrival_records(arrivals: DataFrame) -> DataFrame:
    """Current version of each arrival record id (``cicid``)."""
    return latest_per_key(arrivals, ["cicid"], arrival_version_rank(arrivals.columns))


def current_arrival_fields(arrivals: DataFrame, fields: list[str]) -> DataFrame:
    """``cicid`` and some fields of each record's current version; of ids that come once, only these are read."""
    return latest_per_key(arrivals, ["cicid"], arrival_version_rank(arrivals.columns), ["cicid", *fields])
