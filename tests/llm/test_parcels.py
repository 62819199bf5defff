"""Tests that records reach their bucket intact and exactly once, for any number of shuffle rounds."""

import numpy as np
import pyarrow as pa
import pytest

from tests.checks import get_physical_plan
from worktally.llm.parcels import PACKED_BLOCK_SCHEMA, ShufflePlan, to_record_array

RECORD_DTYPE = np.dtype([("number", "i8"), ("odd", "?")])


@pytest.mark.parametrize(("fan_out", "shuffles"), [(50, 1), (8, 2), (4, 3)])
def test_shuffle_routes_each_record_to_its_bucket_once(spark, fan_out, shuffles):
    plan = ShufflePlan(RECORD_DTYPE, 50, fan_out)

    def pack_batches(batches):
        for numbers in (batch["id"].to_numpy() for batch in batches):
            blocks = plan.pack(
                to_record_array(plan.layout, numbers, numbers % 2), numbers % 50
            )
            yield blocks.slice(0, fan_out)

    def summarize_bucket(records: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "numbers": [np.sort(records["number"])],
                "odd": [int(records["odd"].sum())],
            }
        )

    blocks_df = spark.range(-500, 500, numPartitions=3).mapInArrow(
        pack_batches, PACKED_BLOCK_SCHEMA
    )
    result_df = plan.per_bucket(
        blocks_df, summarize_bucket, "numbers array<long>, odd long"
    )
    assert get_physical_plan(result_df).count("Exchange") == shuffles
    assert sorted(result_df.collect()) == [
        (list(range(first, 500, 50)), first % 2 * 20) for first in range(-500, -450)
    ]
