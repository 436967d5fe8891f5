"""Exact top-k search by inner product with columnar branch-and-bound.

Vectors lie in columns, one row of a matrix per dimension. Scores grow block by
block of dimensions. After each block, the mass that a query and a candidate
have left bounds what can still be added, and candidates that can no longer
reach the k-th best are dropped before the next block is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.groups import runs

#: Vectors in one block of queries and of candidates; a task holds one of each.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 16384
DIMENSIONS = 16


def best_matches(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int):
    """Ids and scores of the ``k`` candidates with the largest inner product.

    ``columns`` has a row per dimension and a column per candidate; ``rest``
    the norm that candidates have left before each block of dimensions.
    """
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), columns.dtype)
    for step, at in enumerate(range(0, len(query), DIMENSIONS)):
        part = columns[at : at + DIMENSIONS]
        score = score + query[at : at + DIMENSIONS] @ (part if len(alive) == len(ids) else part[:, alive])
        if len(alive) <= k or at + DIMENSIONS >= len(query):
            continue
        left = np.linalg.norm(query[at + DIMENSIONS :].astype(float)) * rest[step + 1, alive] * (1 + 1e-9) + 1e-6
        least = np.partition(score - left, len(alive) - k)[len(alive) - k]
        reach = score + left >= least
        if np.count_nonzero(reach) < 0.7 * len(alive):
            alive, score = alive[reach], score[reach]
    if len(alive) > k:
        top = score >= np.partition(score, len(alive) - k)[len(alive) - k]
        alive, score = alive[top], score[top]
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[order]], score[order]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 3):
            asks = block.column("asks").to_numpy()
            ids = block.column("vec_id").to_numpy()
            flat = pa.concat_arrays(c.flatten() for c in block.column("vector").chunks).to_numpy()
            vectors = flat.reshape(len(ids), -1)
            # Doubles hold these sums exactly while they stay under 2**53.
            largest = np.abs(vectors.astype(float)).max(initial=0)
            vectors = vectors.astype(float) if largest**2 * vectors.shape[1] < 2**53 else vectors
            queries, candidates = np.flatnonzero(asks), np.flatnonzero(~asks)
            if not len(queries) or not len(candidates):
                continue
            columns = np.ascontiguousarray(vectors[candidates].T)
            squares = columns.astype(float) ** 2
            rest = np.sqrt([squares[at:].sum(axis=0) for at in range(0, max(len(columns), 1), DIMENSIONS)])
            found = [best_matches(vectors[q], ids[q], ids[candidates], columns, rest, k) for q in queries]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids[queries], [len(i) for i, _ in found])),
                    pa.array(np.concatenate([i for i, _ in found])),
                    pa.array(np.concatenate([s for _, s in found]).astype(np.int64)),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return run


def top_matches(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all vectors searched.

    ``vectors`` has ``vec_id`` and ``embedding``; components are turned into
    ``floor(scale * x)``. ``is_query`` is a condition on ``vec_id``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id. Null ids and vectors with null or non-finite components take
    no part, vectors are compared with those of their own length only, and
    rows that repeat an id count once, with their largest vector.
    """
    whole = (
        vectors.where("vec_id is not null and size(embedding) > 0")
        .where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("vector"))
        .groupBy("vec_id").agg(F.max("vector").alias("vector"))
        .select("vec_id", "vector", F.size("vector").alias("length"), F.expr(is_query).alias("asks"))
    )
    n, asked = whole.agg(F.count("*"), F.count_if("asks")).first()
    blocks = {True: -(-asked // QUERY_BLOCK) or 1, False: -(-n // CANDIDATE_BLOCK) or 1}

    def placed(asks: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[asks]))
        other = F.explode(F.expr(f"sequence(0L, {blocks[not asks] - 1}L)"))
        rows = (whole.where("asks") if asks else whole).select("length", own.alias("own"), other.alias("other"), "vec_id", "vector")
        q, c = ("own", "other") if asks else ("other", "own")
        return rows.select("length", F.col(q).alias("q"), F.col(c).alias("c"), F.lit(asks).alias("asks"), "vec_id", "vector")

    found = (
        placed(True).union(placed(False)).repartition("length", "q", "c").sortWithinPartitions("length", "q", "c")
        .mapInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(f"rank <= {k}")
