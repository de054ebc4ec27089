"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.files import Folder, write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("passing")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the cluster's checkpoint directory and return its path.

    It is removed when the application ends, or when the enclosing ``passing_scratch`` block exits.
    """
    folder = Folder(spark, _get_checkpoint_root(spark)) / f"sluice-{uuid.uuid4().hex}"
    folder.create_temporary()
    _scoped_folders.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike ``checkpoint()``, Parquet lets later steps count rows from footers and prune columns.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Remove this block's scratch folders on exit, so they do not accumulate in long runs."""
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_folders.get():
            folder.remove()
        _scoped_folders.reset(token)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir()
