"""Whitening of embeddings through distributed block matrices.

Every row gets a gapless index.  The centred rows become a BlockMatrix; its transpose times itself is the scatter
matrix, which is as small as the embedding is wide, and its eigenvectors are found locally.  A second product takes
every row to its whitened components.  Spark's matrices read and give DataFrames, so no row passes through Python.

Copies of a vector count once in the statistics: in the matrix of the scatter, all but the first of equal rows are
left out, which is the same as rows of zeros.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.llm.common import carry, uncarry, written

ROWS_PER_BLOCK = 4096
BLOCKS_PER_TASK = 8


def whole_steps(vector: str, scale: int, offset: int) -> str:
    """SQL for ``vector`` as longs: floor(scale * entry) + offset."""
    return f"transform({vector}, c -> CAST(floor({scale}D * CAST(c AS DOUBLE)) AS LONG) + {offset}L)"


def usable(vector: str) -> str:
    """SQL for whether ``vector`` has entries, none of them NULL or non-finite."""
    return f"size({vector}) > 0 AND forall({vector}, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < DOUBLE('Infinity'))"


def _indexed(rows: DataFrame) -> DataFrame:
    """``rows``, which must be stored, with ``index``, gapless from 0."""
    marked = written(rows.withColumn("_mark", F.monotonically_increasing_id()))
    part = F.shiftright("_mark", 33)
    counts = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")  # one row a partition
    starts = counts.select("_part", upto.alias("_start"))
    index = F.col("_start") + F.col("_mark").bitwiseAND(F.lit((1 << 33) - 1))
    return marked.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("index", index).drop("_part", "_mark", "_start")


def _matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """A distributed matrix from ``index`` and the array of doubles ``centred``."""
    vectors = rows.select("index", array_to_vector("centred").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, width).toBlockMatrix(ROWS_PER_BLOCK, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``, its long side shared by tasks of a few blocks each."""
    splits = max(1, matrix.numRowBlocks // BLOCKS_PER_TASK)
    right = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", right, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(
    rows: DataFrame, vector: str = "embedding", components: int = 16, scale: int = 64, offset: int = 1_000_000,
    keep: tuple[str, ...] = ("vec_id",),
) -> DataFrame:
    """One row for each usable row of ``rows`` and component, with the columns ``keep`` and:

    component (int, from 1 by falling eigenvalue), n (long, distinct vectors), deviation (decimal, the exact squared
    distance of n times the vector from the sum of all), whitened (double), explained (double, the component's share
    of the variance) and identity_error (double, how far the covariance of the whitened vectors is from the identity).

    Vectors are turned into whole steps of 1/``scale`` first.  Rows with a NULL or empty vector, or one with NULL or
    non-finite entries, are left out, and so are vectors not as long as most.  Components without variance are left
    out, so equal vectors alone give no rows.
    """
    packed = carry(rows.select(*keep), "_row", ("component", "n", "deviation", "whitened", "explained", "identity_error"))
    steps = rows.where(usable(f"`{vector}`")).select(packed, F.expr(whole_steps(f"`{vector}`", scale, offset)).alias("x"))
    lengths = steps.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = lengths["width"] if lengths else 1
    table = _indexed(steps.where(F.size("x") == width))
    first = written(table.groupBy("x").agg(F.min("index").alias("index")))
    n, *sums = first.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[k]) for k in range(width)]).first()
    sums, count = [s or 0 for s in sums], table.count()

    means = F.array(*[F.lit(s / max(n, 1)) for s in sums])
    centred = lambda t: t.select("index", F.zip_with("x", means, lambda x, m: x - m).alias("centred"))
    covariance = _scatter(_matrix(centred(first), count, width)) / n if n else np.zeros((width, width))
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(values)[::-1][:components]
    order = order[values[order] > 1e-12 * max(values.max(), 1e-300)]
    if len(order):
        whitener = vectors[:, order] / np.sqrt(values[order])
        block = ((0, 0), Matrices.dense(width, len(order), whitener.ravel(order="F").tolist()))
        right = BlockMatrix(rows.sparkSession.sparkContext.parallelize([block], 1), width, len(order))
        product = _matrix(centred(table), count, width).multiply(right).toIndexedRowMatrix()
        projected = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
        projected = written(projected.select("index", vector_to_array("vector").alias("whitened")))
        fitted = projected.join(first.select("index"), "index").select("index", F.col("whitened").alias("centred"))
        error = float(np.abs(_scatter(_matrix(fitted, count, len(order))) / n - np.eye(len(order))).max())
    else:
        projected, error = table.select("index", F.array().cast("array<double>").alias("whitened")), None

    exact = "CAST(d AS DECIMAL(19,0))"
    deviation = F.expr(f"aggregate(_apart, CAST(0 AS DECIMAL(38,0)), (a, d) -> CAST(a + {exact} * {exact} AS DECIMAL(38,0)))")
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: x * F.lit(n).cast("long") - s)
    measured = table.select("_row", "index", apart.alias("_apart")).select("_row", "index", deviation.alias("deviation"))
    explained = F.array(*[F.lit(float(v)) for v in values[order] / max(np.trace(covariance), 1e-300)]).cast("array<double>")
    each = measured.join(projected, "index").select("_row", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return uncarry(
        each, "_row", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("_at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
