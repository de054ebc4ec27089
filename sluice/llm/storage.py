"""Direct file I/O from Spark tasks, on any shared file system that Arrow supports.

Each task attempt writes to unique file names and returns them as rows. Spark commits the rows of
only one attempt to the folder's manifest, which readers use to locate files. A failed or duplicate
attempt therefore leaves, at worst, orphaned files that are never read.
"""

import re
import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

MANIFEST = "manifest"

_MAX_READ_TASKS = 100_000


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so tasks resolve the same file system as Spark."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(folder))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = filesystem.makeQualified(path).toUri().toASCIIString()
    return re.sub("^s3a:", "s3:", uri)


def new_part_filename(part_number: int, suffix: str) -> str:
    return f"part-{part_number:015d}-{uuid.uuid4().hex[:12]}{suffix}"


def create(folder_uri: str, filename: str) -> BinaryIO:
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(
        f"{folder}/{filename}", compression=None, buffer_size=1 << 20
    )


def open_file(folder_uri: str, filename: str) -> BinaryIO:
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{filename}")


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Write the folder's file manifest. Fails if a manifest already exists."""
    files.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition to about one task per file; size-based splits would put all rows in one task."""
    return files.repartition(min(max(files.count(), 1), _MAX_READ_TASKS))
