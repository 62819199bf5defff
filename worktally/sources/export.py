"""Batch and streaming readers for the tables of a tracker export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from worktally.files import Location
from worktally.schemas import TABLES
from worktally.session import configure_session
from worktally.sources.prepared import open_prepared_export

MAX_BROADCAST_FILE_BYTES = 4 * 1024 * 1024

# By default a stream ignores files over a week older than the newest one, such as files restored from a backup.
MAX_FILE_AGE = "36500d"


class Export:
    """A folder with one Parquet file or dataset per table, named ``<table>.parquet``.

    A table may instead be JSON Lines with the same schema, named ``<table>.json``. Schemas are declared, never
    inferred, so opening a table reads no data. A prepared export's folder resolves to its source folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.prepared = open_prepared_export(spark, folder)
        self.folder = Location(spark, self.prepared.source if self.prepared else folder)

    def table(self, name: str) -> DataFrame:
        """Read a snapshot of the table. Files added later are not included."""
        location, file_format = self._find(name)
        return self.spark.read.load(
            location.path, file_format, TABLES[name], mode="FAILFAST"
        )

    def catalog(self, name: str) -> DataFrame:
        """Read a lookup table, with a broadcast hint if its files are small. Larger tables use a shuffle join."""
        location, _ = self._find(name)
        lookup_df = self.table(name)
        return (
            broadcast(lookup_df)
            if location.size_in_bytes() <= MAX_BROADCAST_FILE_BYTES
            else lookup_df
        )

    def stream(self, name: str, max_batch_bytes: int) -> DataFrame:
        """Read the table as a stream that processes each file once, oldest first."""
        _, file_format = self._find(name)
        # The file source treats a plain path as a directory. A glob pattern also matches a single file.
        pattern = f"{self.folder.path}/{{{name}.{file_format}}}"
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        return reader.load(pattern, file_format, TABLES[name], mode="FAILFAST")

    def _find(self, name: str) -> tuple[Location, str]:
        for file_format in ("parquet", "json"):
            location = self.folder / f"{name}.{file_format}"
            if location.exists():
                return location, file_format
        raise FileNotFoundError(f"The export in {self.folder.path} has no table {name}")
