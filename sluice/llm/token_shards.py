"""Store token ids in grammar-compressed shard files that support random access.

Documents are range-partitioned and sorted by id. Each task tokenizes its documents, splits them
into shards and compresses each shard with its own Re-Pair grammar. The manifest records each
shard's start offset in the global token stream.

Shard files are little-endian. The header is ``MAGIC`` followed by five 64-bit integers: the symbol
width in bytes and the counts of terminals, rules, documents and symbols. The remaining sections
are the terminal ids (32 bits), the rules (two symbols each), each symbol's expansion length (32
bits), the document ids (64 bits) and their null mask (8 bits), the token offsets of the documents
and of every 1,024th symbol (both 64 bits, ending with the total), and finally the symbols.
"""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from sluice.llm import storage
from sluice.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    combine_chunks,
    rebatch_by_text_size,
)
from sluice.llm.frames import hash_columns, valid_text
from sluice.llm.grammar import Grammar, compress
from sluice.llm.library_encoder import load_encoder
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import running_sum
from sluice.plans.scratch import materialize
from sluice.sources.files import Folder

MAGIC = b"REPAIR01"
SHARD_TEXT_BYTES = 6 << 20

_INDEX_INTERVAL = 1024


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write shards in ascending ``doc_id`` order.

    The tokenizer is a byte-level BPE ``tokenizers`` file, applied without added special tokens.
    ``folder`` must be a new directory on shared storage. Returns the manifest, with each shard's
    ``file``, ``start``, ``n_docs``, ``n_tokens`` and ``n_bytes``.

    Null or empty text produces only ``end_id``. Null document ids sort first, and ties are broken
    by a hash of the text. Duplicate rows are kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    if (Folder(spark, folder) / storage.MANIFEST).exists():
        raise FileExistsError(folder)
    uri = storage.qualify_path(spark, folder)
    encoder = load_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() * 10**6
        for shard_id, table in enumerate(
            rebatch_by_text_size(batches, shard_text_bytes), base_id
        ):
            ids = encoder.encode(table["text"])
            ids = Ragged.of_lengths(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
            )
            filename = storage.new_part_filename(shard_id, ".repair")
            with storage.create(uri, filename) as file:
                _write_shard(file, combine_chunks(table["doc_id"]), ids)
                stats = {
                    "n_docs": len(ids),
                    "n_tokens": len(ids.values),
                    "n_bytes": file.tell(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": filename, **stats}]
            )

    # The extra keys avoid skew by spreading rows with the same id, even duplicates, across tasks.
    sort_cols = ["doc_id", "body", "origin"]
    keys = col("doc_id").cast("bigint"), hash_columns("text"), spark_partition_id()
    keyed_df = docs.select(*keys, "text").toDF(*sort_cols, "text")
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    files = sorted_df.select("doc_id", valid_text().alias("text")).mapInArrow(
        write_partition,
        "shard bigint, file string, n_docs bigint, n_tokens bigint, n_bytes bigint",
    )
    manifest = (
        order_within_groups(materialize(files), [], ["shard"])
        .scan(end=running_sum(col("n_tokens")))
        .rows
    )
    return storage.commit_manifest(
        manifest.withColumn("start", expr("end - n_tokens")).drop("end"), folder
    )


def read_shards(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode the shards in ``folder`` into one row per document.

    The columns are ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``. The checksum
    covers the decoded token ids as little-endian 32-bit integers. Pass ``with_ids=False`` to verify
    the shards without returning the ids.
    """
    uri = storage.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with storage.open_file(uri, entry["file"]) as file:
                shard = ShardReader(file)
                ids = Ragged(shard.ids(0, shard.n_tokens).view("<i4"), shard.offsets)
            columns = {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids_crc32": [zlib.crc32(doc_tokens) for doc_tokens in ids],
            }
            yield pa.record_batch(
                columns | ({"ids": ids.to_lists()} if with_ids else {})
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    files = storage.repartition_by_file(
        storage.read_manifest(spark, folder).select("file", "start")
    )
    return files.mapInArrow(
        read_partition, schema + (", ids array<int>" if with_ids else "")
    )


class ShardReader:
    """A shard file reader that loads the grammar and indexes eagerly and symbols on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a shard file")
        symbol_width, n_terminals, n_rules, n_docs, self._symbols = self._read(
            "<i8", 5
        ).tolist()
        self._symbol = np.dtype(f"<u{symbol_width}")
        self.grammar = Grammar(
            self._read("<u4", n_terminals),
            self._read(self._symbol, 2 * n_rules).reshape(-1, 2),
            self._read("<u4", n_terminals + n_rules),
        )
        self.doc_ids = pa.array(self._read("<i8", n_docs), mask=self._read("?", n_docs))
        self.offsets = self._read("<i8", n_docs + 1)
        self.n_tokens = int(self.offsets[-1])
        self._marks = self._read("<i8", -(-self._symbols // _INDEX_INTERVAL) + 1)
        self._symbols_at = file.tell()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in the range ``[start, end)``."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"{start} to {end} is not within the shard's {self.n_tokens} ids"
            )
        block = int(self._marks[:-1].searchsorted(start, side="right")) - 1
        start_symbol = block * _INDEX_INTERVAL
        token_offset = int(self._marks[block])
        end_symbol = min(
            int(self._marks.searchsorted(end)) * _INDEX_INTERVAL, self._symbols
        )
        self._file.seek(self._symbols_at + start_symbol * self._symbol.itemsize)
        symbols = self._read(self._symbol, end_symbol - start_symbol)
        return self.grammar.expand(symbols, start - token_offset, end - token_offset)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index`` in this shard."""
        return self.ids(int(self.offsets[index]), int(self.offsets[index + 1]))

    def _read(self, dtype: str | np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * np.dtype(dtype).itemsize), dtype, count
        )


def _write_shard(file: BinaryIO, doc_ids: pa.Array, token_ids: Ragged) -> None:
    grammar, symbols = compress(token_ids.values)
    offsets = lengths_to_offsets(grammar.lengths.take(symbols))
    counts = map(len, (grammar.terminals, grammar.rules, doc_ids, symbols))
    file.write(MAGIC)
    for section in (
        np.array([symbols.itemsize, *counts], np.int64),
        grammar.terminals,
        grammar.rules,
        grammar.lengths,
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        token_ids.offsets,
        np.append(offsets[:-1:_INDEX_INTERVAL], offsets[-1]),
        symbols,
    ):
        file.write(section.astype(section.dtype.newbyteorder("<")).tobytes())
