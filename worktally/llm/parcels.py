"""Batched shuffling of small fixed-size records to avoid Spark's per-row overhead.

Each task packs a batch of records into one binary block per bucket, stored in the ``parcel`` column. With very many
buckets the blocks would be tiny, so records are instead shuffled to progressively finer bucket groups and repacked at
each hop: one shuffle for up to a thousand buckets, two for a million. Packed blocks are always read in sorted order,
so a retried task produces the same output.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from worktally.llm.batches import (
    BLOCK_SIZE,
    Batches,
    mark_group_starts,
    batch_by_size,
    iter_rows,
)
from worktally.llm.hashing import row_fingerprints

PACKED_BLOCK_SCHEMA = "bucket long, parcel binary"


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Choose a bucket count that gives about ``BLOCK_SIZE`` records per bucket without skew, and avoids idle cores."""
    return max(
        math.ceil(n_records / BLOCK_SIZE),
        min(spark.sparkContext.defaultParallelism, 1 + int(n_records) // 10_000),
    )


def to_record_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine columns into a structured array. The first column sets the length; the others may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


@dataclass(frozen=True)
class ShufflePlan:
    """A multi-hop shuffle of records with dtype ``layout`` into about ``buckets`` buckets, ``fan_out`` ways per hop."""

    layout: np.dtype
    buckets: int
    fan_out: int = 1024

    def pack(
        self, records: np.ndarray, bucket_ids: np.ndarray, hop: int = 1
    ) -> pa.RecordBatch:
        """Pack records into blocks for the given hop, routing each record by its non-negative bucket id."""
        n_groups = self.fan_out**hop
        if n_groups >= self.buckets:
            return _pack(records, bucket_ids)
        return _pack(
            to_record_array(self._addressed, records, bucket_ids),
            row_fingerprints(bucket_ids) % np.uint64(n_groups),
        )

    def unpack(self, blocks: Iterable[bytes]) -> np.ndarray:
        """Deserialize the records from packed blocks that have passed through :meth:`forward`."""
        return _unpack(blocks, self.layout)

    def forward(self, blocks: DataFrame) -> DataFrame:
        """Run every shuffle except the last, so that each packed block holds records for a single ``bucket``."""
        hop = 1
        while self.fan_out**hop < self.buckets:
            salt = pmod(
                xxhash64("parcel"), lit(math.ceil(self.buckets / self.fan_out**hop))
            )
            shuffled = blocks.repartition("bucket", salt).sortWithinPartitions(
                "bucket", "parcel"
            )
            hop += 1
            blocks = shuffled.mapInArrow(
                partial(self._repack, hop=hop), PACKED_BLOCK_SCHEMA
            )
        return blocks

    def per_bucket(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` once per bucket with all of its records. Buckets are distributed evenly across partitions."""

        def process_partition(batches: Batches) -> Batches:
            for _, rows in groupby(iter_rows(batches), itemgetter(0)):
                yield func(self.unpack(block for _, block in rows))

        n_partitions = min(
            self.buckets,
            int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        shuffled = self.forward(blocks).repartitionById(
            n_partitions, (col("bucket") % n_partitions).cast("int")
        )
        return shuffled.sortWithinPartitions("bucket", "parcel").mapInArrow(
            process_partition, schema
        )

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("record", self.layout), ("bucket", "i8")])

    def _repack(self, batches: Batches, hop: int) -> Batches:
        blocks = (block for _, block in iter_rows(batches))
        for block_batch in batch_by_size(
            blocks, len, BLOCK_SIZE * self._addressed.itemsize
        ):
            keyed_records = _unpack(block_batch, self._addressed)
            yield self.pack(
                keyed_records["record"].copy(), keyed_records["bucket"], hop
            )


def _pack(records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one block per key, transposed into byte planes so high bytes compress in the shuffle."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order].astype(np.int64)
    byte_matrix = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    starts = np.flatnonzero(mark_group_starts(keys))
    blocks = [
        byte_matrix[start:end].T.tobytes()
        for start, end in zip(starts, [*starts[1:], len(byte_matrix)])
    ]
    return pa.record_batch(
        {"bucket": keys[starts], "parcel": pa.array(blocks, pa.binary())}
    )


def _unpack(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    byte_matrices = [
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1).T
        for block in (b"", *blocks)
    ]
    return np.ascontiguousarray(np.concatenate(byte_matrices)).view(dtype).reshape(-1)
