"""Parquet tables written in atomic, numbered batches.

Each batch is written to a hidden staging directory and then renamed to ``batch=N``, so readers
never see a partial batch. Writing an existing batch ID is a no-op, which makes retries of a
micro-batch or load idempotent. As with a streaming checkpoint, the file system must support atomic
renames and a table must have only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from sluice.plans.joins import join_matching
from sluice.sources.files import Folder, write_parquet

# Empty marker file indicating that a batch supersedes all earlier batches.
OVERWRITE_MARKER = "_REPLACES_EARLIER"

# Estimated cost of opening one batch directory, measured in rows rewritten.
_FOLDER_ROWS = 100


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


class Table:
    """A directory of batches, each of which appends to or overwrites the table.

    Other readers can treat an append-only table as plain partitioned Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType = StructType(),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._written_here: set[int] = set()

    @property
    def path(self) -> str:
        return self._folder.path

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._numbers("batch=[0-9]*")

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def batch_path(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def has(self, batch: int) -> bool:
        return self._batch_folder(batch).exists()

    def live_batches(self, before: int | None = None) -> list[int]:
        """Return the batch IDs in the current snapshot, or the snapshot before the given batch."""

        def filter_visible(batch_ids: list[int]) -> list[int]:
            return [batch for batch in batch_ids if before is None or batch < before]

        base_batch = max(
            filter_visible(self._numbers(f"batch=*/{OVERWRITE_MARKER}")), default=0
        )
        return [
            batch for batch in filter_visible(self.batches()) if batch >= base_batch
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given batch."""
        return self.read_batches(self.live_batches(before)).drop("batch")

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in a ``batch`` column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        paths = [self.batch_path(batch) for batch in batch_ids]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append rows as one batch (the next by default) and return that batch's stored rows."""
        return self._commit(
            df, self.next_batch() if batch is None else batch, replaces=False
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Overwrite the table as of this batch and return that batch's stored rows.

        The previous version is retained for concurrent readers and retries.
        """
        batch = self.next_batch() if batch is None else batch
        committed_df = self._commit(df, batch, replaces=True)
        self.discard_own(keep=[*self.live_batches(before=batch), batch])
        return committed_df

    def is_worth_rewriting(self, changes: DataFrame, batch: int) -> bool:
        """Return whether appended rows, ``changes`` and directory overhead reach the base size.

        Compacting only at this threshold keeps each batch's amortized cost proportional to its size.
        """
        live_ids = self.live_batches(before=batch)
        if not live_ids:
            return True
        df = (
            self.read_batches(live_ids)
            .select("batch")
            .union(changes.select(lit(batch)))
        )
        base_count, total = df.agg(
            count_if(col("batch") == live_ids[0]), count("*")
        ).first()
        return total + _FOLDER_ROWS * len(live_ids) >= 2 * base_count

    def adopt(self, staging_dir: Folder, batch: int, replaces: bool = False) -> None:
        """Commit a directory that the caller has just written as the given batch."""
        if replaces:
            staging_dir.touch(OVERWRITE_MARKER)
        self._folder.create()
        staging_dir.rename_to(self._batch_folder(batch))
        self._written_here.add(batch)

    def renew(self, staging_dir: Folder) -> None:
        """Overwrite the table with a newly staged directory, unless the contents are unchanged.

        Rerunning a job on the same input therefore stores no duplicate version, and readers see
        no new data.
        """
        live_dirs = [self._batch_folder(batch) for batch in self.live_batches()]
        if len(live_dirs) != 1 or self._checksum(live_dirs[0]) != self._checksum(
            staging_dir
        ):
            self.adopt(staging_dir, self.next_batch(), replaces=True)

    def discard_own(self, keep: Iterable[int]) -> None:
        """Delete batches this instance wrote, except ``keep``. Earlier runs are unaffected."""
        for batch in self._written_here - set(keep):
            self._batch_folder(batch).remove()
            self._written_here.remove(batch)

    def _commit(self, df: DataFrame, batch: int, replaces: bool) -> DataFrame:
        if not self.has(batch):
            staging_dir = self._folder / f"_staging-{uuid.uuid4().hex}"
            write_parquet(
                df.to(self.schema.toNullable()), staging_dir.path, self._partition_by
            )
            self.adopt(staging_dir, batch, replaces)
        return self.read_batches([batch]).drop("batch")

    def _checksum(self, directory: Folder) -> tuple[StructType, Row]:
        """Return the schema and a 128-bit checksum independent of row order and file layout."""
        df = self.spark.read.parquet(directory.path)
        hash_cols = [*df.columns, *map(isnull, df.columns)]
        sums = (
            F.sum(xxhash64(lit(seed), *hash_cols).cast("decimal(20)"))
            for seed in (1, 2)
        )
        return df.schema, df.agg(*sums).first()

    def _batch_folder(self, batch: int) -> Folder:
        return Folder(self.spark, self.batch_path(batch))

    def _numbers(self, pattern: str) -> list[int]:
        paths = self._folder.glob(pattern)
        return sorted(int(re.findall(r"batch=(\d+)", path)[-1]) for path in paths)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, updated by upserts.

    A merge writes only the changed rows, and reads return the latest version of each key. To keep
    reads cheap, the table is compacted once it has ``compact_after`` batches and enough changes to
    justify a rewrite. Rows matching ``deleted`` are tombstones that delete their key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        deleted: Column | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._deleted = lit(False) if deleted is None else deleted
        self._compact_after = compact_after

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Insert, update or delete rows. Expects at most one change per key."""
        batch = self.next_batch() if batch is None else batch
        live_ids = self.live_batches(before=batch)
        if len(live_ids) < self._compact_after or not self.is_worth_rewriting(
            changes, batch
        ):
            self.append(changes, batch)
            return
        updates = changes.select(*self.schema.names, lit(batch).alias("batch"))
        merged_df = self._newest_per_key(
            self.read_batches(live_ids).unionByName(updates)
        )
        self.replace(merged_df.where(~self._deleted), batch)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows, optionally before the given batch or filtered to ``keys``."""
        live_ids = self.live_batches(before)
        versions = self.read_batches(live_ids)
        if keys is not None:
            versions = join_matching(
                versions, keys.select(*self.key).distinct(), self.key, "semi"
            )
        latest_df = self._newest_per_key(versions) if len(live_ids) > 1 else versions
        return latest_df.where(~self._deleted).select(*self.schema.names)

    def _newest_per_key(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_exprs = [max_by(name, "batch").alias(name) for name in value_cols]
        # Each key has few versions, so partial aggregation before the shuffle doesn't help. Spark
        # uses sort-based aggregation for string values, which is much faster with a leading hash.
        shuffled_df = versions.withColumn("_hash", xxhash64(*self.key)).repartition(
            "_hash"
        )
        return shuffled_df.groupBy("_hash", *self.key).agg(*latest_exprs)


class GroupedTable(KeyedTable):
    """A keyed table with a few rows per key. A merge replaces all rows for each incoming key."""

    def _newest_per_key(self, versions: DataFrame) -> DataFrame:
        latest_batch = F.max("batch").over(Window.partitionBy(*self.key))
        return versions.withColumn("_newest", latest_batch).where("batch = _newest")


class StagedWrite(AbstractContextManager):
    """Rows staged in a hidden directory under ``base_path``, partitioned by ``part``.

    Each partition can be read, appended to, and then committed to a table without a rewrite.
    """

    def __init__(self, df: DataFrame, base_path: str, partition_by: Sequence[str] = ()):
        self._spark = df.sparkSession
        self._schema = df.schema.toNullable()
        self._folder = Folder(self._spark, base_path) / f"_draft-{uuid.uuid4().hex}"
        self._rows = self._folder / "rows"
        write_parquet(df, self._rows.path, ["part", *partition_by])

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._rows.path)

    def add(self, partition: str, df: DataFrame) -> None:
        data_schema = StructType(
            [field for field in self._schema if field.name != "part"]
        )
        write_parquet(
            df.to(data_schema), f"{self._rows.path}/part={partition}", mode="append"
        )

    def folder(self, partition: str) -> Folder:
        """Return a partition's directory, writing a schema-only file if the partition is empty."""
        partition_dir = self._rows / f"part={partition}"
        if not partition_dir.exists():
            self.add(partition, empty_dataframe(self._spark, self._schema))
        return partition_dir


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    with StagedWrite(df.withColumn("part", lit("all")), path, partition_by) as staged:
        table.renew(staged.folder("all"))
    return table.read()


def save_partitions(staged: StagedWrite, path: str, *partitions: str) -> DataFrame:
    """Overwrite each table ``path/<partition>`` with its staged rows and return their union."""
    df = staged.read().drop("part")
    tables = [
        Table(df.sparkSession, f"{path}/{partition}", df.schema)
        for partition in partitions
    ]
    for table, partition in zip(tables, partitions):
        table.renew(staged.folder(partition))
    return reduce(DataFrame.union, (table.read() for table in tables))


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a non-keyed table, inferring the schema from its files."""
    table = Table(spark, path)
    batch_paths = [table.batch_path(batch) for batch in table.live_batches()]
    if not batch_paths:
        raise FileNotFoundError(f"there is no table at {path}")
    return spark.read.option("basePath", path).parquet(*batch_paths).drop("batch")
