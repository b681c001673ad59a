"""Pair co-occurrence counts over sets, without enumerating pairs into a shuffle.

Input rows are sets of dense item indexes (0..size-1), such as the modules one
installation used.  Each partition folds its rows into co-occurrence matrices
with numpy and emits only their non-zero cells, which are summed after one
shuffle.  Indexes are cut into tiles, and each pair of tiles has a matrix of its
own, made when a row needs it; so a catalog of any size is counted the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import ship_package

# Indexes in a tile (a matrix of 1024 x 1024 int64 is 8 MiB), and matrices a task holds before it sends them.
TILE = 1024
OPEN_MATRICES = 16
# Rows of an indicator matrix.
CHUNK_ROWS = 2048

CELLS = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
                      T.StructField("shared", T.LongType())])


def _cells(held: dict[tuple[int, int], np.ndarray], tile: int) -> Iterator[pd.DataFrame]:
    """The non-zero cells with a <= b of each held matrix."""
    for (i, j), matrix in held.items():
        a, b = np.nonzero(np.triu(matrix) if i == j else matrix)
        yield pd.DataFrame({"a": (a + i * tile).astype(np.int32), "b": (b + j * tile).astype(np.int32),
                            "shared": matrix[a, b]})


def _partial_counts(batches: Iterable[pd.DataFrame], tile: int, open_matrices: int) -> Iterator[pd.DataFrame]:
    """Co-occurrence counts of one partition; a pair may come several times, with a part of its count each."""
    held: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            sets = batch["modules"].iloc[start:start + CHUNK_ROWS]
            row = np.repeat(np.arange(len(sets)), sets.map(len).to_numpy())
            item = np.concatenate([np.asarray(x, dtype=np.int64) for x in sets])
            has = {}
            for i in np.unique(item // tile).tolist():
                inside = item // tile == i
                has[i] = np.zeros((len(sets), tile), dtype=np.float32)
                has[i][row[inside], item[inside] % tile] = 1.0
            for i, j in ((i, j) for i in has for j in has if i <= j):
                both = np.rint(has[i].T @ has[j]).astype(np.int64)
                held[i, j] = held[i, j] + both if (i, j) in held else both
                if len(held) > open_matrices:
                    yield from _cells(held, tile)
                    held.clear()
    yield from _cells(held, tile)


def cooccurrence_counts(sets: DataFrame, column: str, size: int, tile: int = TILE,
                        open_matrices: int = OPEN_MATRICES) -> DataFrame:
    """(a, b, shared) for a <= b: how many rows hold both indexes ``a`` and ``b``.

    The diagonal (a = b) is how many rows hold ``a`` at all.  ``size`` is the
    number of indexes.
    """
    ship_package(sets.sparkSession)
    width = max(1, min(tile, size))
    rows = sets.select(F.col(column).alias("modules"))
    cells = rows.mapInPandas(lambda batches: _partial_counts(batches, width, open_matrices), CELLS)
    return cells.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
