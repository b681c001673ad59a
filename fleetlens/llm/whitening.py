"""Whitened embeddings: uncorrelated components of equal variance.

Equal vectors are grouped first.  The covariance is then a sum over distinct
vectors, each weighted by how many rows have it, and every distinct vector is
whitened once and joined back to its rows.

Entries are rounded down to 1/64, so that vectors can be compared and sums are
exact whatever the order in which tasks end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import list_array, map_batches
from fleetlens.session import fresh_folder
from fleetlens.sources.tables import table_path

#: A rounded entry x stands for (x - OFFSET) / SCALE.
SCALE, OFFSET = 64, 1_000_000
#: Entries of this size or more don't fit and count as broken.
TOO_LARGE = 2.0 ** 48
#: A vector that more than this share of all rows have is joined without a shuffle; there are fewer
#: such vectors than one divided by the share.
HOT_SHARE = 0.001
#: Components with less than this share of the variance are noise of the arithmetic.
LEAST_SHARE = 1e-13

RESULT = ("n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
          "identity_error double")


def rounded(rows: DataFrame, key: str, column: str) -> DataFrame:
    """The key and x, the rounded vector, of the rows whose vector is whole and finite."""
    sound = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    x = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return rows.where(sound & (F.size(column) > 0)).select(key, x.alias("x"))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, len(flat) // max(1, batch.num_rows))


def _exactly(values: np.ndarray, factor: int) -> np.ndarray:
    """The values as Python's integers if ``factor`` times the largest doesn't fit into 64 bits."""
    return values.astype(object) if int(np.abs(values).max(initial=0)) * factor >= 2 ** 63 else values


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly."""
    middle = [s // n for s in sums]
    rest = np.array([s - n * m for s, m in zip(sums, middle)], np.int64)
    return _exactly(x - np.array(middle, np.int64), 2 * n) * n - rest


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | int = 0
    for batch in batches:
        weight = batch.column("weight").to_numpy()
        x = _exactly(_matrix(batch, "x"), int(weight.sum()))
        total = total + (x * weight[:, None]).sum(axis=0).astype(object)
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(map(Decimal, total)), pa.decimal128(38, 0))],
            ["i", "total"])


def _sum(vectors: DataFrame) -> list[int]:
    """Sum of each dimension over all rows, by weight."""
    parts = map_batches(vectors.select("x", "weight"), _sums, "i int, total decimal(38,0)")
    return [int(r.total) for r in parts.groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()]


def _products(batches: Iterable[pa.RecordBatch], centred) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | int = 0
    for batch in batches:
        rows = centred(batch)
        total = total + (rows * batch.column("weight").to_numpy()[:, None]).T @ rows
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         ["i", "j", "total"])


def _covariance(vectors: DataFrame, n: int, size: int, centred) -> np.ndarray:
    """Weighted covariance of what ``centred`` makes of each batch; only sums leave the tasks."""
    parts = map_batches(vectors, lambda batches: _products(batches, centred), "i int, j int, total double")
    found = np.zeros((size, size))
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        found[r.i, r.j] = found[r.j, r.i] = r.total / n
    return found


def _whitened(batches: Iterable[pa.RecordBatch], n: int, sums: list[int], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gap = _deviations(_matrix(batch, "x"), n, sums)
        square = _exactly(gap, int(np.abs(gap).max(initial=0)) * gap.shape[1])
        values = (gap.astype(np.float64) / n) @ axes
        yield pa.RecordBatch.from_arrays(
            [batch.column("x"), batch.column("weight"), batch.column("copies"),
             pa.array([Decimal(int(s)) for s in (square * square).sum(axis=1)], pa.decimal128(38, 0)),
             list_array(values.ravel(), np.full(len(values), values.shape[1]), pa.float64())],
            ["x", "weight", "copies", "deviation", "whitened"])


def whiten(rows: DataFrame, components: int = 32, by_count: bool = True, key: str = "vec_id",
           column: str = "embedding") -> DataFrame:
    """Whiten each row's vector by the covariance of all of them.

    The fit weighs a distinct vector by its rows, or by one if not
    ``by_count``.  Returns for each row its key, n (the fit's weight),
    deviation (sum over dimensions of (n * x - S)^2, with S the sums of x),
    whitened (components by falling variance), explained (their shares of the
    variance) and identity_error (how far the whitened vectors' covariance is
    from the identity at most).

    Rows are left out if their vector is null, empty, holds null, non-finite or
    huge entries, or has another length than most rows.  Repeated rows are kept
    and a null key stays null.  Components without variance are not returned,
    so that equal vectors alone have none; no rows give no rows.
    """
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, "whitening")
    vectors = rounded(rows, key, column)
    weight = F.col("copies") if by_count else F.lit(1).cast("long")
    vectors.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight).write.parquet(
        f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    usual = distinct.groupBy(F.size("x").alias("size")).agg(
        F.sum("copies").alias("rows"), F.sum("weight").alias("n")).orderBy(F.desc("rows"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], rows.select(key).schema).select(
            key, *[F.lit(None).cast(t.split(" ", 1)[1]).alias(t.split(" ", 1)[0]) for t in RESULT.split(", ")])
    size, n = usual["size"], usual["n"]
    distinct = distinct.where(F.size("x") == size)
    sums = _sum(distinct)
    covariance = _covariance(distinct, n, size, lambda b: _deviations(_matrix(b, "x"), n, sums).astype(np.float64) / n)
    variance, axes = np.linalg.eigh(covariance)
    trace = np.trace(covariance)
    order = [k for k in np.argsort(-variance)[:components] if variance[k] > LEAST_SHARE * trace]
    explained = [float(variance[k] / trace) for k in order]
    axes = axes[:, order] / np.sqrt(variance[order])
    map_batches(distinct, lambda batches: _whitened(batches, n, sums, axes),
                "x array<long>, weight long, copies long, deviation decimal(38,0), whitened array<double>").write.parquet(
        f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    middle = whitened.select([F.sum(F.col("whitened")[k] * F.col("weight")) / n for k in range(len(order))]).first()
    error = np.abs(_covariance(whitened.select("whitened", "weight"), n, len(order),
                               lambda b: _matrix(b, "whitened") - np.array(middle)) - np.eye(len(order)))
    # a vector that many rows share would meet them all in one task
    hot = F.col("copies") > usual["rows"] * HOT_SHARE
    frequent = F.broadcast(whitened.where(hot))
    joined = vectors.join(frequent, "x").unionByName(
        vectors.join(frequent.select("x"), "x", "left_anti").join(whitened.where(~hot), "x"))
    return joined.select(key, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.lit(explained).cast("array<double>").alias("explained"),
                         F.lit(float(error.max(initial=0))).alias("identity_error"))


def components_of(whitened: DataFrame, key: str = "vec_id") -> DataFrame:
    """A row for each component of each vector; deviations past 64 bits become null."""
    return whitened.select("*", F.posexplode("whitened").alias("at", "value")).select(
        key, (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error")


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of all ``embeddings``."""
    return components_of(whiten(spark.read.parquet(table_path(root, "embeddings"))))
