"""Corpus storage in size-bounded blocks, for operators that need multiple passes.

A block is one row holding a few megabytes of consecutive documents, compressed. Each block can
pre-aggregate its documents before a shuffle, and corpus-wide results are joined back by block id.
Documents are not partitioned by any column, so skewed ids, sources or duplicate groups cannot
produce an oversized block. Every pass and every retry sees the same documents at the same
positions.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.llm.arrays import rebatch_by_text_size
from sluice.llm.frames import shuffle_partitions
from sluice.llm.memory import release_memory
from sluice.plans.scratch import create_scratch_folder

BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = "block bigint, text_bytes bigint, packed binary"

# Flush a row group every few blocks. By default, Parquet buffers 100 rows before checking the size.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class Blocks:
    """Documents stored in blocks. The schema must include a ``text`` column."""

    spark: SparkSession
    path: str
    schema: StructType
    text_bytes: int

    @classmethod
    def store(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, table in enumerate(
                rebatch_by_text_size(batches, block_bytes), first_block_id
            ):
                row = {
                    "block": block_id,
                    "text_bytes": table["text"].nbytes,
                    "packed": _serialize_table(table),
                }
                yield pa.RecordBatch.from_pylist([row])
            release_memory()

        spark = docs.sparkSession
        path = f"{create_scratch_folder(spark)}/blocks"
        docs.mapInArrow(pack_blocks, _BLOCK_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        total_bytes = (
            spark.read.schema(_BLOCK_SCHEMA)
            .parquet(path)
            .agg(F.sum("text_bytes"))
            .first()[0]
        )
        return cls(spark, path, docs.schema, total_bytes or 0)

    def shards(self, text_bytes_per_shard: int) -> int:
        """Return a shard count that bounds the per-shard size of data derived from the texts."""
        min_shards = min(shuffle_partitions(self.spark), self.text_bytes >> 16)
        return max(self.text_bytes // text_bytes_per_shard + 1, min_shards)

    def map(
        self, func: Callable[[int, pa.Table], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's id and documents, and return the resulting rows."""
        arrow_schema = resolve_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed in zip(
                    batch["block"].to_pylist(), batch["packed"]
                ):
                    yield pa.RecordBatch.from_pylist(
                        [*func(block_id, _deserialize_table(packed))], arrow_schema
                    )
            release_memory()

        return self._rows().mapInArrow(process_partition, schema)

    def map_partitions(
        self,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's document batches, like ``mapInArrow``."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = (
                _deserialize_table(packed)
                for batch in batches
                for packed in batch["packed"]
            )
            return func(
                doc_batch for table in tables for doc_batch in table.to_batches()
            )

        return self._rows().mapInArrow(process_partition, schema)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table | Iterable[dict]],
        schema: str | StructType,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the rows of ``other_df`` cogrouped by ``block``."""
        arrow_schema = resolve_arrow_schema(schema)

        def process_cogroup(block: pa.Table, matching_rows: pa.Table) -> pa.Table:
            rows = func(
                block["block"][0].as_py(),
                _deserialize_table(block["packed"][0]),
                matching_rows,
            )
            if not isinstance(rows, pa.Table):
                rows = pa.Table.from_pylist([*rows], arrow_schema)
            release_memory()
            return rows.cast(arrow_schema)

        cogrouped = self._rows().groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(process_cogroup, schema)

    def _rows(self) -> DataFrame:
        return (
            self.spark.read.schema(_BLOCK_SCHEMA)
            .parquet(self.path)
            .select("block", "packed")
        )


def apply_per_shard(
    df: DataFrame, func: Callable[[pa.Table], Iterable[dict]], schema: str
) -> DataFrame:
    """Group by ``shard``, apply ``func`` to each group, and return the resulting rows."""
    arrow_schema = resolve_arrow_schema(schema)

    def process_shard(shard: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([*func(shard)], arrow_schema)

    return df.groupBy("shard").applyInArrow(process_shard, schema)


def resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()
