"""Parquet and directory utilities for any file system that Spark supports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write a DataFrame as Parquet, failing by default if the path exists.

    Dictionary encoding is disabled: most log columns have high cardinality, so it would slow
    writes and save little space.
    """
    writer = df.write.option("parquet.enable.dictionary", False)
    writer.parquet(path, mode, partitionBy=list(partition_by) or None)


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._location) or []
        return [match.getPath().toString() for match in matches]

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._system.createNewFile((self / name)._location)

    def rename_to(self, target: "Folder") -> None:
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and delete it when Spark exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete this directory recursively. Only use on those the caller wrote in this run."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
