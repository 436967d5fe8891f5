"""Ranked search for the documents that share the rarest words with a text.

The index is a table. Each of its rows covers up to a thousand documents: their
ids, their vocabulary, and the grid of terms and documents as a treap of impacts.
A search reads the table twice, once to count in how many documents the terms
occur and once to descend the grids, carrying the best documents found so far
from one grid to the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import PUNCTUATION, release_unused, texts
from starmart.llm.treap import Treap, build

#: Documents and terms in one row of the index, unless a single text is longer; they bound a task's memory.
GRID_DOCUMENTS, GRID_TERMS = 1024, 500_000
#: Items searched for in one pass over the index, and bytes of their texts.
PASS_ITEMS, PASS_BYTES = 1000, 4_000_000
#: Parts in which an item's best documents are first compared, so that no task gets those of all others.
PARTS = 64
NO_ID = 2**63 - 1
#: A grid's document ids, term hashes, documents that hold each term, and treap; arrays are kept as their bytes,
#: the treap's distances compressed.
INDEX = "ids binary, terms binary, held binary, height int, quarters binary, steps binary"


def _term_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, its size, and the hash and text of every term."""
    for part in texts(column, 1 << 20):
        starts, ends, owner = part.words(PUNCTUATION)
        yield part.first, len(part), part.span_hash(part.prefix_hash(fold_case=True), starts, ends), owner


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, size, _, owner in _term_hashes(batch.column(0)):
            yield pa.RecordBatch.from_pydict({"documents": [len(np.unique(owner))], "terms": [len(owner)]})


def _grid(ids: list[np.ndarray], hashes: list[np.ndarray], owner: list[np.ndarray], documents: int, total: int):
    """One row of the index, for documents numbered as ``owner`` says."""
    ids, hashes, owner = map(np.concatenate, (ids, hashes, owner))
    terms, rows = np.unique(hashes, return_inverse=True)
    length = np.bincount(owner, minlength=len(ids))
    entries, times = np.unique(rows * len(ids) + owner, return_counts=True)
    rows, columns = np.divmod(entries, len(ids))
    # Impacts are whole numbers; Python's integers hold the product of the counts at any size.
    longer = {n: 50 + 50 * n * documents // total for n in np.unique(length).tolist()}
    discount = np.array([longer[n] for n in length.tolist()], np.int64)[columns]
    height, quarters, steps = build(rows, columns, 1_000_000_000 * times // (1000 * times + 20 * discount))
    held = np.bincount(rows)
    return pa.RecordBatch.from_pydict({
        "ids": [ids.tobytes()], "terms": [terms.tobytes()], "held": [held.astype(np.int32).tobytes()],
        "height": pa.array([height], pa.int32()), "quarters": [quarters.tobytes()], "steps": [pa.compress(steps.astype(np.int32).tobytes(), "zstd", asbytes=True)],
    })


def _array(value: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _unpacked(steps: pa.BinaryScalar, quarters: pa.BinaryScalar) -> np.ndarray:
    """The distances: one for the whole grid and one for each quarter with entries."""
    cells = 1 + int(np.bitwise_count(_array(quarters, np.uint8)).sum(dtype=np.int64))
    return np.frombuffer(pa.decompress(steps.as_buffer(), 4 * cells, "zstd"), np.int32)


def build_index(docs: DataFrame) -> DataFrame:
    """Index all documents that have a term; store the result as a table to search it several times.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. Columns besides ``doc_id`` and ``text`` are ignored, a null or blank
    text is left out, and rows that repeat an id are documents of their own.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    documents, total = (
        docs.select("text").mapInArrow(_lengths, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, owners, n_docs, n_terms = [], [], [], 0, 0
        for batch in batches:
            all_ids = batch.column(0).to_numpy()
            for first, size, found, owner in _term_hashes(batch.column(1)):
                if n_terms and (n_docs + size > GRID_DOCUMENTS or n_terms + len(found) > GRID_TERMS):
                    yield _grid(ids, hashes, owners, documents, total)
                    ids, hashes, owners, n_docs, n_terms = [], [], [], 0, 0
                with_terms, owner = np.unique(owner, return_inverse=True)
                ids.append(all_ids[first + with_terms])
                hashes.append(found)
                owners.append(owner + n_docs)
                n_docs, n_terms = n_docs + len(with_terms), n_terms + len(found)
        if n_terms:
            yield _grid(ids, hashes, owners, documents, total)

    return docs.mapInArrow(run, INDEX)


def _held(wanted: np.ndarray):
    """In how many documents of each grid the wanted terms occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, held in zip(batch.column(0), batch.column(1)):
                _, at, to = np.intersect1d(_array(terms, np.uint64), wanted, assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_pydict({"term": to, "held": _array(held, np.int32)[at].astype(np.int64)})

    return run


def _search(items: list[tuple[np.ndarray, np.ndarray]], k: int):
    """The best documents of each item over all grids of a task; an item is its terms and their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for batch in batches:
            for at in range(batch.num_rows):
                ids, terms, height, quarters, steps = (batch.column(c)[at] for c in range(5))
                ids, terms = _array(ids, np.int64), _array(terms, np.uint64)
                grid = Treap.load(height.as_py(), _array(quarters, np.uint8), _unpacked(steps, quarters))
                for i, (wanted, weights) in enumerate(items):
                    rows = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                    here = terms[rows] == wanted
                    if not here.any():
                        continue
                    docs, scores = best[i]
                    least = int(scores[-1]) if len(scores) == k else 1
                    columns, sums = grid.best_columns(rows[here], weights[here], k, least)
                    docs, scores = np.append(docs, ids[columns]), np.append(scores, sums)
                    order = np.lexsort((docs, -scores))[:k]
                    best[i] = docs[order], scores[order]
                del grid
                release_unused()
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(items)), [len(d) for d, _ in best])),
            pa.array(np.concatenate([d for d, _ in best])), pa.array(np.concatenate([s for _, s in best])),
        ], ["item", "doc_id", "score"])

    return run


def _passes(items: DataFrame) -> Iterator[pa.Table]:
    """The items in portions of bounded size."""
    held, size = [], 0
    for row in items.toLocalIterator():
        length = len(row["text"] or "")
        if held and (len(held) == PASS_ITEMS or size + length > PASS_BYTES):
            yield pa.table({"item_id": [r[0] for r in held], "text": pa.array([r[1] for r in held], pa.string())})
            held, size = [], 0
        held.append(row)
        size += length
    if held:
        yield pa.table({"item_id": [r[0] for r in held], "text": pa.array([r[1] for r in held], pa.string())})


def _ranked(index: DataFrame, items: pa.Table, documents: int, k: int) -> DataFrame:
    spark = index.sparkSession
    terms = [np.empty(0, np.uint64)] * items.num_rows
    for first, size, hashes, owner in _term_hashes(items.column("text")):
        for i in range(size):
            terms[first + i] = np.unique(hashes[owner == i])
    wanted = np.unique(np.concatenate(terms))
    held = np.zeros(len(wanted), np.int64)
    counted = index.select("terms", "held").mapInArrow(_held(wanted), "term long, held long")
    for row in counted.groupBy("term").agg(F.sum("held").alias("held")).collect():
        held[row["term"]] = row["held"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    searched = [(t, weight[np.searchsorted(wanted, t)]) for t in terms]
    found = index.select("ids", "terms", "height", "quarters", "steps").mapInArrow(
        _search(searched, k), "item long, doc_id long, score long")
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
    names = spark.createDataFrame(list(enumerate(items.column("item_id").to_pylist())), "item long, item_id long")
    return found.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of an index that score highest for each row of ``items``.

    ``items`` has ``item_id`` and ``text``. A term that few documents hold weighs
    more, and a document gains less from each further occurrence and from one in a
    long text. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal
    scores by smaller id, null ids last. Documents that score nothing are left out;
    an item without known terms has no rows. Items are taken in portions, each of
    which reads the index twice.
    """
    size = index.select(F.sum(F.octet_length("ids"))).first()[0] or 0
    result = index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for portion in _passes(items.select(F.col("item_id").cast("long").alias("item_id"), "text")):
        result = result.union(_ranked(index, portion, size // 8, k))
    return result
