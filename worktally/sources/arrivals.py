"""Split a growing source table into batches for incremental ingestion into a stored table."""

import json
import math
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
    xxhash64,
)

from worktally.sources.stored import StoredTable


def iter_pending_batches(
    table: StoredTable, source_df: DataFrame, id_column: str, max_batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield up to ``max_batches`` batches covering the ``received_at`` days not yet fully ingested, oldest first.

    Each batch is paired with its commit metadata: a fingerprint of its days. A committed day is reprocessed only if
    rows have been added to it since.
    """
    if max_batches < 1:
        raise ValueError("batches must be at least 1")
    checksum = F.sum(xxhash64(id_column).cast("decimal(20)"))
    grouped_by_day = source_df.groupBy(unix_date(to_date("received_at")).alias("day"))
    # Safe to collect: one small row per calendar day.
    fingerprints = grouped_by_day.agg(concat_ws(":", count("*"), checksum)).collect()
    committed = {
        tuple(day)
        for commit_metadata in table.notes()
        for day in json.loads(commit_metadata)
    }
    pending = sorted({tuple(day) for day in fingerprints} - committed)

    for chunk in batched(pending, max(1, math.ceil(len(pending) / max_batches))):
        start, end = (
            date_from_unix_date(lit(day)).cast("timestamp")
            for day in (chunk[0][0], chunk[-1][0] + 1)
        )
        yield source_df.filter(
            (col("received_at") >= start) & (col("received_at") < end)
        ), json.dumps(chunk)
