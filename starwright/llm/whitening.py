"""Whitening of embeddings with distributed block matrices.

Components are first rounded down to whole steps, which makes sums and distances
exact and lets copies of a vector be recognised.  The mean and the covariance are
taken over the different vectors, so that a vector with many copies does not bend
them.  Centred vectors are rows of a ``BlockMatrix``; its product with its own
transpose is the scatter matrix, whose eigenvectors are found on the driver, as it
is only as wide as a vector.  A second product projects all rows on the leading
components, scaled to unit variance.

Defined cases: vectors that are null, empty or hold null or non-finite entries
take no part; rows repeating an id or with a null id are separate rows; components
without variance are left out, so a single different vector, or an empty table,
gives an empty result; other columns are ignored.  Vectors of several lengths raise
an error.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.sources.workspace import materialize

BLOCK = 1024
#: Row blocks that one task multiplies when all blocks add up to one small product.
BLOCKS_PER_TASK = 32
_RESULT = "row long, whitened array<double>"


def in_steps(vector: Column, steps: int) -> Column:
    """Components as whole numbers of 1/``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * float(steps)).cast("long"))


def _numbered(vectors: DataFrame) -> DataFrame:
    """The rows with a gapless number ``row``, stored."""
    place = F.monotonically_increasing_id()
    stored = materialize(vectors.withColumn("part", F.shiftright(place, 33)).withColumn("place", place.bitwiseAND((1 << 33) - 1)), "vectors")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    # One row per stored partition.
    return stored.join(F.broadcast(offsets), "part").withColumn("row", F.col("offset") + F.col("place")).drop("part", "place", "offset")


def _blocks(rows: DataFrame, centre: np.ndarray, n_rows: int) -> BlockMatrix:
    """Centred vectors ``x`` at their places ``row``; places without a row hold zeros."""
    centred = F.zip_with("x", F.lit(centre.tolist()), lambda x, mean: x - mean)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select(F.col("row").alias("index"), array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n_rows, len(centre)).toBlockMatrix(BLOCK, BLOCK)


def _inner(matrix: BlockMatrix, n_rows: int) -> np.ndarray:
    """The matrix's transpose times the matrix."""
    tasks = math.ceil(n_rows / BLOCK / BLOCKS_PER_TASK)
    # Spark's product takes the number of parts to cut the inner dimension into; its Python form leaves that at one task.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def _local(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    """A matrix of the driver in blocks."""
    cut = [((i // BLOCK, 0), Matrices.dense(*matrix[i : i + BLOCK].shape, matrix[i : i + BLOCK].ravel("F"))) for i in range(0, len(matrix), BLOCK)]
    return BlockMatrix(spark.sparkContext.parallelize(cut), BLOCK, BLOCK, *matrix.shape)


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on the leading principal components (at most 1,024), each with mean 0 and variance 1.

    One row per vector: the id, ``deviation``, ``whitened`` (one number per
    component), and the same in all rows: ``n``, the number of different vectors,
    ``explained``, each component's share of the variance, and ``identity_error``, the
    largest difference between the covariance of the result and the identity matrix.
    ``deviation`` is the squared distance from the mean in steps, times n squared: exact.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    known = vectors.where(F.coalesce(finite & (F.size(vector_col) > 0), F.lit(False)))
    rows = _numbered(known.select(F.col(id_col).alias("id"), in_steps(F.col(vector_col), steps).alias("x")))
    total, width, widest = rows.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if width != widest:
        raise ValueError(f"vectors have between {width} and {widest} components")
    # Copies meet in one row while still in their tasks, so a vector with many copies is no burden.
    different = materialize(rows.groupBy("x").agg(F.min("row").alias("row")), "different-vectors")
    n, *sums = different.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(width or 0)]).first()
    variance, axes = np.zeros(0), np.zeros((0, 0))
    if n > 1:
        centre = np.array(sums) / n
        fitted = _blocks(different, centre, total)
        covariance = _inner(fitted, total) / n
        variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
        order = np.argsort(-variance)[:components]
        order = order[variance[order] > variance.max() * width * np.finfo(float).eps]
        explained, variance, axes = variance[order] / np.trace(covariance), variance[order], axes[:, order]
    if not len(variance):
        kind = vectors.schema[id_col].dataType.simpleString()
        return spark.createDataFrame([], f"`{id_col}` {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])  # the largest entry is positive
    scale = _local(spark, axes / np.sqrt(variance))
    error = np.abs(_inner(fitted.multiply(scale), total) / n - np.eye(len(variance))).max()
    projected = _blocks(rows, centre, total).multiply(scale).toIndexedRowMatrix().rows
    whitened = spark.createDataFrame(projected.map(lambda r: (r.index, r.vector.toArray().tolist())), _RESULT)
    apart = F.zip_with("x", F.lit(list(sums)), lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda sum_, a: (sum_ + a * a).cast("decimal(38,0)"))
    same = {"n": F.lit(n).cast("long"), "explained": F.lit(explained.tolist()), "identity_error": F.lit(float(error))}
    result = rows.join(whitened, "row").withColumn("deviation", deviation).withColumns(same)
    return result.select(F.col("id").alias(id_col), "n", "deviation", "whitened", "explained", "identity_error")
