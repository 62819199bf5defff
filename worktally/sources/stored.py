"""Merge-on-read Parquet tables maintained by incremental and streaming jobs.

Each batch writes only its changed rows to a new folder and commits by adding a marker file. Partial writes are
therefore invisible, replayed batches are skipped, and files are never rewritten in place. Reads merge the batches
with the latest snapshot. When too many batches accumulate they are compacted into one rollup, and the whole table is
rewritten as a new snapshot only if their combined size is also large.

Snapshots and rollups are sorted by the key's hash bucket (``_slot``) and index the bucket range of each file. Key
lookups open only the files that can match, so the cost of a batch scales with its changes rather than the table size.
"""

import json
import time
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    rank,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from worktally.files import Location
from worktally.operators.keyed import latest_per_key, skew_join

COMMIT_MARKER = "_COMMITTED"
BATCH = "batch"
ROLLUP = "rollup"
SNAPSHOT = "snapshot"
METADATA_FIELDS = [
    StructField("_batch", LongType()),
    StructField("_cleared", BooleanType()),
    StructField("_slot", IntegerType()),
]

NUM_BUCKETS = 1 << 20
BUCKET_INDEX_FILE = "_SLOTS"

# Lookups of up to this many buckets also push a filter down to the scan, so it can skip pages within files.
MAX_PUSHDOWN_BUCKETS = 1_000

# Compaction writes a new snapshot once the deltas reach this fraction of the previous snapshot's size.
SNAPSHOT_AT_SHARE = 0.25


class Commit(NamedTuple):
    """A committed folder. Commits sort by batch ID, with a rollup or snapshot after the last batch it includes."""

    batch: int
    kind: str
    folder: str


class StoredTable:
    """A single-writer table that is updated in batches, with batch IDs increasing from 1.

    With a ``key``, which must never be null, a batch's rows for a key replace all earlier rows for that key.
    Without one, the table is an append-only log. Readers see the table as of the time they opened it.

    Lookups use the ``lookup_by`` columns, which default to the key. A log can instead be partitioned by the string
    column ``part_by``, whose values must be valid folder names.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str] = (),
        max_folders: int = 32,
        lookup_by: Sequence[str] = (),
        part_by: str | None = None,
    ):
        self.location = location
        self.schema = schema
        self.key = list(key)
        self.max_folders = max_folders
        self.lookup_by = list(lookup_by or key)
        self.part_by = part_by
        folders = location.folders_holding(COMMIT_MARKER)
        self._commits = sorted(
            Commit(int(name.split("-")[0]), name.split("-")[1], name)
            for name in folders
        )

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch: 0 after the initial load, or -1 for a new table."""
        return self._commits[-1].batch if self._commits else -1

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot. This is a no-op if the table already has commits."""
        if not self._commits:
            self._write(SNAPSHOT, 0, self._marked(df))

    def rewrite(self, df: DataFrame, note: str) -> None:
        """Overwrite the table with a new snapshot without consuming a batch ID."""
        self._write(SNAPSHOT, max(self.last_batch, 0), self._marked(df), note)

    def commit(
        self,
        batch_id: int,
        df: DataFrame,
        cleared: DataFrame | None = None,
        note: str = "",
    ) -> None:
        """Commit a batch idempotently. Keys in ``cleared`` have their old rows deleted even if ``df`` omits them."""
        if batch_id > self.last_batch:
            self._write(BATCH, batch_id, self._marked(df, cleared), note)
            self._compact()

    def merge(
        self, batch_id: int, df: DataFrame, version_cols: Sequence[str], note: str = ""
    ) -> None:
        """Upsert the latest row for each key if it is newer than the stored row, comparing by ``version_cols``.

        The result does not depend on row order, duplicates or batch boundaries.
        """
        stored_versions = self.rows_for(df).select(
            *self.key, struct(*version_cols).alias("_stored")
        )
        is_newer = col("_stored").isNull() | (struct(*version_cols) > col("_stored"))
        self.commit(
            batch_id,
            latest_per_key(df, self.key, version_cols)
            .join(stored_versions, self.key, "left")
            .filter(is_newer),
            note=note,
        )

    def append_new(
        self, batch_id: int, df: DataFrame, id_col: str, note: str = ""
    ) -> DataFrame:
        """Deduplicate by ``id_col``, append the rows not already in the log, and return the appended rows.

        Only the batch's ID range is looked up. When IDs increase over time, as delivery sequence numbers do, Parquet
        statistics prune nearly all of the log. Rows with the same ID must have the same ``lookup_by`` values.
        """
        new_df = df.select(*self.schema.names).dropDuplicates([id_col])
        if self._commits:
            min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
            existing_df = self.rows_for(df) if self.lookup_by else self.read()
            new_df = new_df.join(
                existing_df.filter(col(id_col).between(min_id, max_id)),
                id_col,
                "left_anti",
            )
        self.commit(batch_id, new_df, note=note)
        return self.written_by(batch_id)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows committed by the given batch."""
        return self._live(
            [
                commit
                for commit in self._commits
                if (commit.batch, commit.kind) == (batch_id, BATCH)
            ]
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of batch ``through`` (inclusive)."""
        commits = self._needed(through)
        base, deltas = commits[:1], commits[1:]
        if not self.key or not deltas:
            return self._live(commits)
        return self._live(deltas).unionByName(
            self._live(base).join(self._scan(deltas), self.key, "left_anti")
        )

    def rows_for(self, keys_df: DataFrame, through: int | None = None) -> DataFrame:
        """Return the rows that match ``keys_df`` on the ``lookup_by`` columns. ``keys_df`` is evaluated twice."""
        keys_df = keys_df.select(*self.lookup_by)
        buckets = keys_df.agg(sort_array(collect_set(self._slot()))).first()[0]
        commits = self._needed(through)
        matched_df = skew_join(
            self._scan(commits, buckets),
            keys_df.distinct(),
            self.lookup_by,
            "left_semi",
        )
        return self._live(commits, matched_df)

    def parts_from(self, start_value: str) -> DataFrame:
        """Return the rows where ``part_by`` >= ``start_value``, pruning all other partitions."""
        folders = [self.location / commit.folder for commit in self._needed()]
        partitions = [
            (folder, partition)
            for folder in folders
            for partition in folder.entries("part=*")
            if partition >= f"part={start_value}"
        ]
        return self._read(
            [f"{folder.path}/{partition}" for folder, partition in partitions]
        ).select(*self.schema.names)

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the pre-images (``sign`` -1) and post-images (``sign`` 1) of keys changed after ``batch_id``."""
        deltas = [
            commit
            for commit in self._commits
            if commit.kind == BATCH and commit.batch > batch_id
        ]
        preimages = self.rows_for(self._scan(deltas), through=batch_id).withColumn(
            "sign", lit(-1)
        )
        return preimages.unionByName(self._live(deltas).withColumn("sign", lit(1)))

    def notes(self, kind: str = BATCH) -> list[str]:
        """Return the non-empty notes from commits of the given kind, oldest first."""
        commits = [commit for commit in self._commits if commit.kind == kind]
        notes = (
            (self.location / f"{commit.folder}/{COMMIT_MARKER}").read_text()
            for commit in commits
        )
        return [note for note in notes if note]

    def _needed(self, through: int | None = None) -> list[Commit]:
        """Return the minimal commits needed to read the table: a base, an optional rollup and any later batches."""
        required: list[Commit] = []
        for commit in self._commits:
            if through is None or commit.batch <= through:
                retained = {BATCH: required, ROLLUP: required[:1], SNAPSHOT: []}[
                    commit.kind
                ]
                required = [*retained, commit]
        return required

    def _compact(self) -> None:
        base, *deltas = self._needed()
        if len(deltas) < self.max_folders:
            return
        base_size, *delta_sizes = (
            (self.location / commit.folder).size_in_bytes()
            for commit in (base, *deltas)
        )
        if sum(delta_sizes) < SNAPSHOT_AT_SHARE * base_size:
            self._write(ROLLUP, self.last_batch, self._newest(deltas))
        else:
            self._write(SNAPSHOT, self.last_batch, self._marked(self.read()))

    def _slot(self) -> Column:
        if not self.lookup_by:
            return lit(0)
        lookup_cols = (
            col(name).cast(self.schema[name].dataType) for name in self.lookup_by
        )
        return pmod(xxhash64(*lookup_cols), lit(NUM_BUCKETS)).cast("int")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.location.spark.read.schema(
            StructType(self.schema.fields + METADATA_FIELDS)
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _scan(
        self, commits: Sequence[Commit], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Scan the commits' raw rows. If given, ``buckets`` must be sorted and is used for data skipping."""
        paths = []
        for folder in (self.location / commit.folder for commit in commits):
            if (
                buckets is not None
                and (index_file := folder / BUCKET_INDEX_FILE).exists()
            ):
                for file_name, min_bucket, max_bucket in json.loads(
                    index_file.read_text()
                ):
                    if bisect_left(buckets, min_bucket) < bisect_right(
                        buckets, max_bucket
                    ):
                        paths.append(f"{folder.path}/{file_name}")
            else:
                paths.append(folder.path)
        if buckets is None or len(buckets) > MAX_PUSHDOWN_BUCKETS:
            return self._read(paths)
        return self._read(paths).filter(
            col("_slot").isin(buckets) | col("_slot").isNull()
        )

    def _newest(
        self, commits: Sequence[Commit], df: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows, including tombstones, from the latest of these commits that contains the key."""
        df = self._scan(commits) if df is None else df
        if not self.key or len(commits) < 2:
            return df
        recency_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")

    def _live(
        self, commits: Sequence[Commit], df: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._newest(commits, df)
            .filter(~col("_cleared"))
            .select(*self.schema.names)
        )

    def _marked(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        df = df.select(*self.schema.names, lit(False).alias("_cleared"))
        if cleared is None:
            return df
        return df.unionByName(
            cleared.select(*self.key, lit(True).alias("_cleared")),
            allowMissingColumns=True,
        )

    def _write(
        self, kind: str, batch_id: int, flagged_df: DataFrame, note: str = ""
    ) -> None:
        commit = Commit(
            batch_id,
            kind,
            f"{batch_id:010d}-{kind}-t{time.time_ns()}-{uuid.uuid4().hex}",
        )
        folder = self.location / commit.folder
        df = flagged_df.withColumns(
            {"_batch": lit(batch_id).cast("long"), "_slot": self._slot()}
        )
        if self.part_by:
            df.withColumn("part", col(self.part_by)).write.partitionBy("part").parquet(
                folder.path
            )
        elif self.lookup_by and kind != BATCH:
            # The row hash acts as a salt, so a hot key can be split across several files.
            repartitioned_df = df.repartitionByRange(
                "_slot", xxhash64(*self.schema.names)
            )
            repartitioned_df.sortWithinPartitions("_slot").write.parquet(folder.path)
            bucket_ranges = (
                self._read([folder.path])
                .groupBy("_metadata.file_name")
                .agg(F.min("_slot"), F.max("_slot"))
            )
            (folder / BUCKET_INDEX_FILE).create_text(
                json.dumps(bucket_ranges.collect())
            )
        else:
            df.write.parquet(folder.path)
        (folder / COMMIT_MARKER).create_text(note)
        self._commits.append(commit)


def filter_since_batch_start(
    history_df: DataFrame, timestamp_col: str, batch_df: DataFrame, batch_time: Column
) -> DataFrame:
    """Filter ``history_df`` to rows whose ``timestamp_col`` is at or after the minimum ``batch_time`` in ``batch_df``.

    The lower bound is collected first and applied as a literal, so predicate pushdown can skip older files.
    """
    start_micros = batch_df.agg(unix_micros(F.min(batch_time))).first()[0]
    return history_df.filter(
        col(timestamp_col) >= timestamp_micros(lit(start_micros).cast("long"))
    )


def pin_parameters(location: Location, **parameters: object) -> None:
    """Record the parameters used to build a folder's tables, and raise ``ValueError`` if a later run changes them."""
    parameters_file = location / "_PARAMETERS"
    requested = json.dumps(parameters, default=str, sort_keys=True)
    if not parameters_file.exists():
        parameters_file.create_text(requested)
    elif (recorded := parameters_file.read_text()) != requested:
        raise ValueError(
            f"{location.path} was built with {recorded}; use a new output folder for {requested}"
        )
