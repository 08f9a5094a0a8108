"""Whitened embeddings through Spark MLlib's block matrices.

Centred vectors become the rows of a matrix dealt over the cluster in blocks.
Its transpose times itself is their scatter, as small as a vector is long; the
eigenvectors of that, scaled, whiten the rows in a second multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.fixed_point import fixed_point
from patronage.operators.stored import stored
from patronage.session import run_folder

BLOCK_ROWS = 1024


@dataclass
class Whitening:
    """What ``whiten`` found: the rows, and what holds for all of them."""

    rows: DataFrame  # index, whitened (array, a component each)
    sums: list[int]  # of each dimension
    n: int
    explained: list[float]  # each component's part of the variance
    identity_error: float


def product(a: BlockMatrix, b: BlockMatrix, splits: int) -> BlockMatrix:
    """``a`` times ``b``, with the dimension they share cut into ``splits`` parts that are multiplied apart and then added.

    Python's ``BlockMatrix.multiply`` can't say so, and would send all blocks
    that make up one block of the result to a single task.
    """
    found = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(found, a.rowsPerBlock, b.colsPerBlock)


def covariance(rows: BlockMatrix, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of centred rows."""
    splits = max(1, -(-n // (8 * rows.rowsPerBlock)))
    return product(rows.transpose(), rows, splits).toLocalMatrix().toArray() / n


def indexed(vectors: DataFrame, folder: str) -> DataFrame:
    """Write ``vectors`` with ``index``, which numbers the rows from 0 without gaps."""
    rows = stored(vectors.select("*", F.monotonically_increasing_id().alias("place")), folder, "vectors")
    task, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # a row per task that wrote some
    counts = sorted(rows.groupBy(task.alias("task")).agg(F.count("*").alias("n")).collect())
    firsts = np.cumsum([0, *(c.n for c in counts)]).tolist()
    firsts = rows.sparkSession.createDataFrame([(c.task, at) for c, at in zip(counts, firsts)], "task long, first long")
    return rows.join(F.broadcast(firsts), task == F.col("task")).select(*vectors.columns, (F.col("first") + within).alias("index"))


def whiten(vectors: DataFrame, components: int = 32) -> Whitening:
    """Whiten ``vectors`` (index, x): index numbers them from 0, x is an array of longs, all of one length.

    Components are unit eigenvectors of the covariance by falling eigenvalue, at
    most ``components`` of them; those without variance are left out.
    """
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return Whitening(vectors.select("index", F.array().cast("array<double>").alias("whitened")), [], 0, [], 0.0)
    n, totals, width = sums[0].n, [s.sum for s in sums], len(sums)
    # n * x - sum is exact, so no digits are lost to the size of the mean
    centred = F.zip_with("x", F.lit(totals), lambda x, s: (x * F.lit(n).cast("long") - s).cast("double") / n)
    rows = MLUtils.convertVectorColumnsFromML(vectors.select("index", array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(rows, n, width).toBlockMatrix(BLOCK_ROWS, width)
    values, axes = np.linalg.eigh(covariance(matrix, n))
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int((values > values[0] * width * 1e-14).sum()))
    if not kept:
        return Whitening(vectors.select("index", F.array().cast("array<double>").alias("whitened")), totals, n, [], 0.0)
    scaled = axes[:, :kept] / np.sqrt(values[:kept])
    scaled = vectors.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, scaled.ravel("F").tolist()))], 1)
    white = product(matrix, BlockMatrix(scaled, width, kept), 1)
    error = float(np.abs(covariance(white, n) - np.eye(kept)).max())
    found = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return Whitening(found.select("index", vector_to_array("vector").alias("whitened")), totals, n, (values[:kept] / values.sum()).tolist(), error)


def explained_components(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 0) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding) as whole numbers; a row for each vector and component.

    ``fixed_point`` says how numbers are rounded and which vectors are left out.
    ``deviation`` is a vector's
    squared distance from the mean times the squared number ``n`` of vectors, null
    where it exceeds a long.  ``explained`` is the component's part of the variance,
    ``identity_error`` how far the covariance of all results is from the identity.
    Repeated rows are vectors of their own.  Other columns of ``vectors`` are left
    out.  Without any variance there are no components, hence no rows.
    """
    usable = indexed(fixed_point(vectors.select("vec_id", "embedding"), scale, offset), run_folder(vectors.sparkSession, "whitening"))
    found = whiten(usable.select("index", "x"), components)
    apart = F.zip_with("x", F.lit(found.sums or [0]), lambda x, s: F.try_subtract(F.try_multiply(F.lit(found.n).cast("long"), x), s))
    apart = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = usable.select("vec_id", "index", apart.alias("deviation")).join(found.rows, "index")
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(found.explained or [0.0]), F.col("at") + 1).alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 32 whitened components of every usable embedding, from components in steps of 1/64, all made positive."""
    return explained_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), offset=1_000_000)
