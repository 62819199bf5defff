"""Helpers for transferring rows between Spark and Python in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Number of bytes, words or records a task processes per batch.
BLOCK_SIZE = 1 << 20


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_by_size(
    items: Iterable, size_func: Callable[[object], int], target_size: int = BLOCK_SIZE
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_func(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator of tuples, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def estimate_row_size(row: tuple) -> int:
        return 256 + sum(
            len(value) for value in row if isinstance(value, (str, bytes, list))
        )

    def process_partition(batches: Batches) -> Batches:
        for rows in batch_by_size(func(iter_rows(batches)), estimate_row_size):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def rebatch_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch sorted numeric rows as NumPy columns so that no key is split across batches."""
    pending: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        if pending:
            columns = {
                name: np.concatenate([pending[name], values])
                for name, values in columns.items()
            }
        last_group_start = np.flatnonzero(
            mark_group_starts(*(columns[key] for key in keys))
        )[-1]
        if last_group_start:
            yield {name: values[:last_group_start] for name, values in columns.items()}
        pending = {name: values[last_group_start:] for name, values in columns.items()}
    if pending:
        yield pending


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_group_start


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and the integers in those ranges."""
    counts = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )
