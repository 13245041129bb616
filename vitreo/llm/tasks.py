"""Arrow functions over the partitions of a table."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from vitreo.session import ship_package


def release_memory() -> None:
    """Give the system back what the allocators keep of freed memory.

    Spark keeps Python workers for later tasks. Each would go on holding what its largest task took, beside
    the workers that are busy.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the workers."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(task, schema)


def map_groups(rows: DataFrame, key: str, run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``applyInArrow`` for each value of the column ``key``, likewise."""
    def group(table: pa.Table) -> pa.Table:
        found = run(table)
        release_memory()
        return found

    ship_package(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(group, schema)
