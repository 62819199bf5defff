"""Hadoop FileSystem helpers for file operations that Spark does not expose."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("A folder is required")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def absolute_path(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size_in_bytes(self) -> int:
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories that contain ``file_name``."""
        statuses = (
            self.file_system.globStatus((self / f"*/{file_name}").hadoop_path) or []
        )
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def entries(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the files and subdirectories that match a glob pattern."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically write a small text file, which must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
