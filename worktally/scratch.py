"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and tells the planner the
size of its files. They are compressed, so a table that Spark chooses to broadcast can be far larger in memory.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from worktally.files import Location

logger = logging.getLogger(__name__)

_staged_in_scope: ContextVar[list[Location] | None] = ContextVar(
    "staged_in_scope", default=None
)
_folder_of_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="worktally-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new path in the shared folder for trial runs."""
    if output is None:
        output = _new_path(spark, "output")
        logger.info("No output folder was given; writing to %s", output)
    elif not str(output).strip():
        raise ValueError("The output folder must not be blank")
    return str(output).rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path in the shared folder.

    It is deleted when the enclosing :func:`staging_scope` exits, or on application exit if there is no active scope.
    """
    parent_folder = Location(spark, _new_path(spark, "staged"))
    parent_folder.file_system.mkdirs(parent_folder.hadoop_path)
    scope = _staged_in_scope.get()
    if scope is None:
        parent_folder.file_system.deleteOnExit(parent_folder.hadoop_path)
    else:
        scope.append(parent_folder)
    return f"{parent_folder.path}/data"


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a :func:`new_scratch_folder` and read it back with ``spark``."""
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.parquet(folder)
    staged_df = spark.read.schema(rows.schema).parquet(folder)
    _folder_of_table[staged_df] = folder
    return staged_df


def restage(superseded: DataFrame, rows: DataFrame) -> DataFrame:
    """Stage ``rows`` for the next iteration, then delete the files that :func:`stage` wrote for ``superseded``."""
    staged_df = stage(rows)
    folder = Location(rows.sparkSession, _folder_of_table.pop(superseded))
    folder.file_system.delete(folder.hadoop_path, True)
    return staged_df


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete only the tables that were staged inside the block."""
    staged_locations: list[Location] = []
    token = _staged_in_scope.set(staged_locations)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for location in staged_locations:
            location.file_system.delete(location.hadoop_path, True)


def _new_path(spark: SparkSession, kind: str) -> str:
    return f"{get_shared_folder(spark).rstrip('/')}/worktally-{kind}-{uuid.uuid4().hex}"
