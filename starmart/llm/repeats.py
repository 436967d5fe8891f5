"""Passages that documents repeat from one another, removed from all but the first.

Seed and extend. A passage of ``length`` words is known by its seed, the word
sequence with the smallest hash among the shorter ones that it holds. Equal
passages have equal seeds, so only seeds are compared across the corpus at
first, about a fourth as many as there are words. Where a seed is shared, the
match is extended both ways to every passage around it, and these are compared
in turn. Passages that overlap join to the longest repeats.

Texts are dealt to chunks of bounded size, and each chunk names a seed or
passage once, however many of its documents hold it. The most common passage of
the corpus therefore brings one row per chunk to its comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import Texts, texts, windows

#: Bytes of text in one chunk, on average; they bound a task's memory.
CHUNK_BYTES = 6_000_000
SLICE_BYTES = 1 << 20
NO_ID = 2**63 - 1
EMPTY = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]
).empty_table()


def passages(part: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Hash, seed and first word of every passage of ``length`` words, and the words."""
    words = part.words()
    starts, ends, owner = words
    hashes = part.span_hash(part.prefix_hash(), starts, ends)
    whole, first = windows(hashes, owner, length)
    size = min(length, length // 2 + 2)
    short = np.full(len(hashes), ~np.uint64(0))
    found, at = windows(hashes, owner, size)
    short[at] = found
    seed = short[first]
    for k in range(1, length - size + 1):
        seed = np.minimum(seed, short[first + k])
    return whole, seed, first, words


def _passages_of(chunk: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, seed and document id of all passages in a chunk."""
    ids = chunk.column("doc_id").to_numpy()
    found = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for part in texts(chunk.column("text"), SLICE_BYTES):
        whole, seed, first, (_, _, owner) = passages(part, length)
        found.append((whole, seed, ids[part.first + owner[first]]))
    return tuple(map(np.concatenate, zip(*found)))


def _first_ids(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with the smallest and the largest id that has it."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    begins = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    if not len(begins):
        return keys, ids, ids
    return keys[begins], np.minimum.reduceat(ids, begins), np.maximum.reduceat(ids, begins)


def _is_in(keys: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which keys are among the sorted ``chosen`` ones."""
    if not len(chosen):
        return np.zeros(len(keys), bool)
    return chosen[np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)] == keys


def _sorted(column: pa.ChunkedArray) -> np.ndarray:
    return np.sort(column.to_numpy().view(np.uint64))


def _rows(chunk: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    return pa.table({"chunk": np.full(len(keys), chunk, np.int64), "key": keys.view(np.int64), **columns})


def _seeds(length: int):
    """The distinct seeds of a chunk, with the smallest and largest id that hold them."""

    def run(key: tuple, chunk: pa.Table) -> pa.Table:
        _, seed, ids = _passages_of(chunk, length)
        keys, low, high = _first_ids(seed, ids)
        return _rows(key[0].as_py(), keys, low=low, high=high)

    return run


def _extended(length: int):
    """The distinct passages of a chunk around the seeds that other documents share."""

    def run(key: tuple, chunk: pa.Table, shared: pa.Table) -> pa.Table:
        whole, seed, ids = _passages_of(chunk if shared.num_rows else chunk.slice(0, 0), length)
        near = _is_in(seed, _sorted(shared.column("key")))
        keys, low, _ = _first_ids(whole[near], ids[near])
        return _rows(key[0].as_py(), keys, low=low)

    return run


def _kept_words(part: Texts, words: tuple, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each text's kept words, joined by one space."""
    starts, ends, owner = (x[kept] for x in words)
    edge = np.zeros(len(part.data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    take = np.cumsum(edge[:-1]) > 0
    data = part.data.copy()
    # A kept word that another one follows in its text has white space after it.
    gaps = ends[:-1][owner[:-1] == owner[1:]]
    data[gaps] = 32
    take[gaps] = True
    return data[take], np.concatenate(([0], np.cumsum(take)))[part.offsets]


def _without_repeats(length: int):
    """Remove what an earlier document has, in this chunk or, as ``earlier`` says, in others."""

    def run(key: tuple, chunk: pa.Table, earlier: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return EMPTY
        ids = chunk.column("doc_id").to_numpy()
        whole, _, holder = _passages_of(chunk, length)
        keys, low, high = _first_ids(whole, holder)
        keys, low = keys[low < high], low[low < high]
        elsewhere = _sorted(earlier.column("key"))
        n_words, n_removed, kept_texts = [], [], []
        for part in texts(chunk.column("text"), SLICE_BYTES):
            whole, _, first, words = passages(part, length)
            owner = words[2]
            gone = _is_in(whole, elsewhere)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, whole), len(keys) - 1)
                gone |= (keys[at] == whole) & (low[at] < ids[part.first + owner[first]])
            edge = np.zeros(len(owner) + 1, np.int64)
            np.add.at(edge, first[gone], 1)
            np.add.at(edge, first[gone] + length, -1)
            kept = np.cumsum(edge[:-1]) == 0
            data, offsets = _kept_words(part, words, kept)
            n_words.append(np.bincount(owner, minlength=len(part)))
            n_removed.append(np.bincount(owner[~kept], minlength=len(part)))
            kept_texts.append(pa.StringArray.from_buffers(
                len(part), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)))
        return pa.table({
            "doc_id": pa.array(ids, mask=ids == NO_ID), "n_words": np.concatenate(n_words),
            "n_removed": np.concatenate(n_removed), "text": pa.chunked_array(kept_texts, pa.string()),
        })

    return run


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every passage of ``length`` or more words that a document with a smaller id holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left,
    joined by single spaces. Every row of ``docs`` gives one row. What counts is
    where passages stand in the input, not what is left of it. Words are compared
    unchanged. A null text has no words. A null id counts as larger than any other;
    rows with equal ids remove nothing from each other. Columns besides ``doc_id``
    and ``text`` are ignored. Passages are compared by 64-bit hashes.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text",
    ).groupBy("chunk")
    of_key = Window.partitionBy("key")
    shared = (
        dealt.applyInArrow(_seeds(length), "chunk long, key long, low long, high long")
        .withColumn("least", F.min("low").over(of_key)).withColumn("most", F.max("high").over(of_key))
        .where("least < most").select("chunk", "key")
    )
    earlier = (
        dealt.cogroup(shared.groupBy("chunk")).applyInArrow(_extended(length), "chunk long, key long, low long")
        .withColumn("least", F.min("low").over(of_key)).where("least < low").select("chunk", "key")
    )
    return dealt.cogroup(earlier.groupBy("chunk")).applyInArrow(
        _without_repeats(length), "doc_id long, n_words long, n_removed long, text string")
