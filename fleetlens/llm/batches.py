"""Helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import ship_package
from fleetlens.sources.tables import table_path

#: Most text bytes that one step of an operator holds at once (one row at least).
STEP_BYTES = 2 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder of exports."""
    return spark.read.parquet(table_path(root, "documents"))


def _release() -> None:
    """Give free memory back to the system: Python workers idle between tasks, and each would keep its most."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def map_batches(rows: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``rows.mapInArrow``, with this package at hand where the function runs; memory is released after each partition."""
    ship_package(rows.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            _release()

    return rows.mapInArrow(run, schema)


def steps(batches: Iterable[pa.RecordBatch], column: str = "text",
          limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``.

    A row longer than the limit comes alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's values; a null counts as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Lists of the given lengths over one flat array."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of runs laid one after another: starts[0], starts[0] + 1, ..."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
