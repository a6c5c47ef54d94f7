"""Whitening of vectors: uncorrelated components of unit variance, strongest first.

Centred rows form a ``BlockMatrix``. Its transpose times itself is the scatter matrix, which has one row and
column for each dimension and is decomposed on the driver. The same blocks times the whitening matrix (unit
eigenvectors over the roots of their eigenvalues) are the result. No block, task or driver array grows with the
number of rows: the rows of the product are split over as many tasks as there are groups of blocks.

Vectors are integers, so that sums, and with them the centre, are exact in whatever order tasks finish.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.index import with_index_and_count
from sparkworks.storage import JobTables

COMPONENTS = 8
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 4  # of the scatter product

_SCHEMA = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _scatter(rows: BlockMatrix, n_blocks: int) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``.

    The result is one block, and by default a single task would multiply all that goes into it. Its JVM
    method takes the number of parts to split that work into; the Python one does not pass it on.
    """
    parts = -(-n_blocks // BLOCKS_PER_TASK)
    left, right = rows.transpose()._java_matrix_wrapper, rows._java_matrix_wrapper._java_model
    product = BlockMatrix(left.call("multiply", right, parts), rows.colsPerBlock, rows.colsPerBlock)
    return product.toLocalMatrix().toArray()


def _strongest(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    return values[::-1][:components], vectors[:, ::-1][:, :components]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each of ``vectors`` and each of its first ``components`` components.

    ``vectors`` is ``(id long, vector array<long>)``; rows without a vector take no part, other columns are
    ignored, and short vectors are filled up with zeros. Columns: ``id``; ``component``, from 1 by falling
    variance; ``n``, the number of vectors; ``deviation``, the sum of squares of ``n`` times the centred vector;
    ``whitened``; ``explained``, the component's share of all variance; ``identity_error``, how far the covariance of
    ``whitened`` is from the identity at most.

    Repeated rows and ids count and come out once each. Without vectors, or if all are empty, the result is
    empty. Components along which the vectors don't vary can't be scaled: ``whitened`` is null there.
    """
    spark = vectors.sparkSession
    tables = JobTables(spark)
    usable = vectors.select(F.col("id").cast("long").alias("id"), "vector").where(F.col("vector").isNotNull())
    indexed, n = with_index_and_count(usable, ["id"], "index")
    sums = dict(indexed.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect())
    if not sums:
        return spark.createDataFrame([], _SCHEMA)

    total = F.array(*[F.lit(sums[k]).cast("long") for k in range(len(sums))])
    gap = F.zip_with("vector", total, lambda x, s: n * F.coalesce(x, F.lit(0)) - s)
    square = lambda x: x.cast("decimal(19,0)") * x.cast("decimal(19,0)")
    centred = tables.store(indexed.select("index", "id", gap.alias("gap")).select(
        "index", "id", F.transform("gap", lambda x: x / n).alias("centred"),
        F.aggregate("gap", F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + square(x)).cast("decimal(38,0)")).alias("deviation")),
        "centred-vectors")

    rows = MLUtils.convertVectorColumnsFromML(centred.select("index", array_to_vector("centred").alias("vector")), "vector")
    blocks = IndexedRowMatrix(rows, n, len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums)).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = _scatter(blocks, -(-n // BLOCK_ROWS)) / n
    values, directions = _strongest(covariance, components)
    varied = values > len(sums) * np.finfo(float).eps * max(values[0], 0.0)
    scaled = directions / np.sqrt(np.where(varied, values, np.inf))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1),
                            *scaled.shape)
    whitened = tables.store(blocks.multiply(whitening).toIndexedRowMatrix().rows.map(
        lambda row: (row.index, row.vector.toArray().tolist())).toDF("index long, whitened array<double>"), "whitened-vectors")
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)

    known = [k for k in range(len(values)) if varied[k]]
    pairs = [(a, b) for a in known for b in known if a <= b]
    covariances = whitened.agg(F.lit(0), *[F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b)))
                                           for a, b in pairs]).first()[1:]
    error = max((abs(c - (a == b)) for c, (a, b) in zip(covariances, pairs)), default=None)
    shares = F.array(*[F.lit(float(v / covariance.trace()) if ok else 0.0) for v, ok in zip(values, varied)])
    scalable = F.array(*[F.lit(bool(ok)) for ok in varied])
    return centred.join(whitened, "index").select("id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(F.get(scalable, F.col("at")), F.col("value")).alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
