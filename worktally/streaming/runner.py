"""Shared infrastructure for streaming jobs: output folders, sources and exactly-once batch processing.

Spark replays an interrupted micro-batch with the same ID and rows, and stored tables commit each batch ID only once,
so a job can be stopped safely at any point. No job sets a watermark, so late data is never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from worktally.config import Settings
from worktally.files import Location
from worktally.operators.comments import parse_comment_log
from worktally.operators.versions import clean_updates
from worktally.scratch import resolve_output_folder, stage, staging_scope
from worktally.sources.results import write_result_manifest, read_result
from worktally.sources.stored import StoredTable
from worktally.tracker import Tracker


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger settings for a streaming job.

    Attributes:
        max_batch_bytes: Soft limit on the input file size per micro-batch. A batch always includes at least one file.
        every: Processing-time trigger interval, such as ``"1 minute"``, for polling new files until the job is stopped.
            If unset, the job processes the available files and returns, to be rerun by a scheduler.
    """

    max_batch_bytes: int = 64 * 1024**3
    every: str | None = None


class StreamJob:
    """A streaming job whose tables and checkpoint are stored under ``output``/``name``."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        output: str | None,
        pace: MicroBatchConfig,
    ):
        self.tracker = Tracker(spark, folder, settings)
        self.home = Location(spark, resolve_output_folder(spark, output)) / name
        self.spark = spark
        self.pace = pace

    def source(self, table_name: str) -> DataFrame:
        """Read an export table as a stream."""
        return self.tracker.export.stream(table_name, self.pace.max_batch_bytes)

    def comments(self) -> DataFrame:
        """Return the stream of parsed comments."""
        return parse_comment_log(self.source("issue_comments"))

    def updates(self) -> DataFrame:
        """Return the stream of cleaned issue versions."""
        return clean_updates(
            self.source("issue_updates"), self.tracker.settings.vocabulary
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        lookup_by: Sequence[str] = (),
    ) -> StoredTable:
        """Open a stored table in the job's output folder."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StoredTable(self.home / name, schema, key, lookup_by=lookup_by)

    def deliver(
        self, table: StoredTable, columns: Sequence[str] = (), unless: str | None = None
    ) -> None:
        """Write the manifest that points readers to the job's result table."""
        write_result_manifest(self.home, table, columns, unless)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[int, DataFrame], None]
    ) -> DataFrame:
        """Call ``process_batch`` with each micro-batch's 1-based ID and rows, then return the stored result."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Staging evaluates the batch's plan exactly once and reloads the rows in the job's own session, where
            # adaptive query execution can handle skewed joins.
            with staging_scope():
                process_batch(batch_id + 1, stage(batch_df, self.spark))

        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=f"{self.home.path}/_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return read_result(self.spark, self.home.path)
