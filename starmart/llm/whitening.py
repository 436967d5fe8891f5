"""Embeddings projected on their leading components, each scaled to unit variance.

Spark forms the list of distinct vectors and sums their means and covariance; what
reaches the driver is one matrix of dimensions by dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.eigen import leading_eigenvectors
from starmart.sources.storage import new_run_folder

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size)


def _total(vectors: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``part`` makes of each batch; long or double."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch.column(0), size)).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    rows = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(rows.collect())])


def _deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distances from the mean, n times as long; null beyond the range of a long."""
    rough = ((float(n) * vectors - sums) ** 2).sum(axis=1)
    return pa.array(((n * vectors - sums) ** 2).sum(axis=1), mask=rough > 2.0**63 * (1 - 1e-9))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project every vector on the leading components of all distinct ones.

    ``vectors`` has ``vec_id`` and ``embedding``; entries become ``floor(scale * x)``.
    Returns a row for each vector and component, numbered from 1 by falling variance:
    ``n``, the number of distinct vectors; ``deviation``, the exact sum of squares of
    n times the vector less the sum of all; ``whitened``; ``explained``, the
    component's share of the variance; and ``identity_error``, how far the covariance
    of the whitened vectors is from the identity at most.

    Vectors that are null, empty or hold null or non-finite entries take no part, nor
    do those of another length than most have. Components without variance are left
    out, so equal vectors alone give no rows. Rows that repeat an id are kept, and
    other columns ignored.
    """
    spark = vectors.sparkSession
    whole = (
        vectors.where("size(embedding) > 0")
        .where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("x"))
    )
    lengths = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    common = lengths.first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    size = common["size"]
    whole = whole.where(F.size("x") == size)
    folder = new_run_folder(spark, "distinct-vectors")
    whole.select("x").distinct().write.parquet(folder)
    fitted = spark.read.parquet(folder)

    n = fitted.count()
    sums = _total(fitted, size, "long", lambda x: x.sum(axis=0))
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _total(fitted, size, "double", products).reshape(size, size) / n
    variances, axes = leading_eigenvectors((covariance + covariance.T) / 2, components)
    if not len(variances):
        return spark.createDataFrame([], RESULT)
    axes = axes / np.sqrt(variances)
    k = len(variances)
    whitened = _total(fitted, size, "double", lambda x: ((x - mean) @ axes).T @ ((x - mean) @ axes)).reshape(k, k) / n
    error = float(np.abs(whitened - np.eye(k)).max())
    explained = variances / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)), _deviations(x, n, sums).take(row), pa.array(((x - mean) @ axes).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, RESULT)
