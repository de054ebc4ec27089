"""Batch and streaming readers for Parquet logs.

A log is a single file or all files under a directory, which may be empty. The schema is validated
first, because Spark would read a missing column as nulls and a gate would then skip every record.
For a table that has been overwritten, only the current version is read.
"""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sluice.functions.wire import to_text
from sluice.sources import schemas
from sluice.sources.tables import Table

# Lossless coercions from stored to declared types. Timestamps without a time zone are read as UTC.
_TYPE_COERCIONS = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaMismatchError(ValueError):
    """Raised when a log is missing a declared column or stores it with a different type."""


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a log with the given schema."""
    return _open(spark, spark.read, path, schema)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a log of account-keyed payloads: input, buffered or delivered records."""
    return read_log(spark, path, schemas.TRANSACTIONS)


def read_control(spark: SparkSession, path: str) -> DataFrame:
    """Read a log of flag updates."""
    return read_log(spark, path, schemas.CONTROL)


def stream_log(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Stream a log from its earliest file, reading up to ``max_files`` per micro-batch.

    Columns in ``optional`` are null if missing from the log.
    """
    options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return _open(spark, spark.readStream.options(**options), path, schema, optional)


def stream_decoded_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a log, decoding its last two columns from ``key_bytes``/``value_bytes`` if needed."""
    columns = StructType.fromDDL(schema).names
    raw_cols = dict(zip(columns[-2:], ("key_bytes", "value_bytes")))
    optional = (
        raw_cols.keys()
        if "value_bytes" in _read_column_types(spark, path)
        else raw_cols.values()
    )
    combined_schema = f"{schema}, key_bytes binary, value_bytes binary"
    df = stream_log(spark, path, combined_schema, optional=optional)
    decoded_cols = {
        name: coalesce(name, to_text(col(raw))) for name, raw in raw_cols.items()
    }
    return df.withColumns(decoded_cols).select(*columns)


def _open(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    optional: Collection[str] = (),
) -> DataFrame:
    table = Table(spark, path)
    live_ids = table.live_batches()
    stale_ids = [batch for batch in table.batches() if live_ids and batch < live_ids[0]]
    current_path = table.batch_path(live_ids[0]) if stale_ids else path
    read_schema = StructType.fromDDL(schema)
    stored_types = _read_column_types(spark, current_path)
    df = reader.schema(read_schema).parquet(path, recursiveFileLookup=True)
    if stale_ids:
        batch = regexp_extract("_metadata.file_path", r".*/batch=(\d+)/", 1)
        df = df.where(batch.try_cast("bigint") >= live_ids[0])
    if "shard" in read_schema.names and "shard" not in stored_types:
        # A log partitioned by shard stores that column only in its directory names.
        path_shard = regexp_extract("_metadata.file_path", r".*/shard=(-?\d+)/", 1)
        df = df.withColumn("shard", coalesce("shard", path_shard.try_cast("bigint")))
        if stored_types and "shard" in spark.read.parquet(current_path).columns:
            stored_types["shard"] = "bigint"
    mismatches = [
        f"{name} should be {dtype} but is {stored_types.get(name, 'missing')}"
        for name, dtype in df.dtypes
        if stored_types
        and stored_types.get(name, dtype if name in optional else None) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return df


def _read_column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a log's column types after coercion, or an empty dict if it has no files yet."""
    try:
        dtypes = spark.read.parquet(path, recursiveFileLookup=True).dtypes
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}
    return {name: _TYPE_COERCIONS.get(dtype, dtype) for name, dtype in dtypes}
