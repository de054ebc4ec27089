"""User-defined stateful processing with persistent state per account."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.functions.times import floor_div
from sluice.operators.records import drop_null_payloads
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import following, latest, running_sum, upcoming
from sluice.plans.scratch import materialize
from sluice.sources.tables import GroupedTable, Table
from sluice.state.progress import Cursor
from sluice.streaming.job import Locations, StreamJob

KEY_COLUMNS = ["shard", "account"]
_KEY_SCHEMA = "shard bigint, account string"


class KeyedLogic(Protocol):
    """Processes a batch of records, given the current state of their accounts.

    ``states`` has shard, account and a ``state`` struct, with any number of rows per account. The
    result has those columns plus an ``emitted`` struct; its non-null states replace the input states.
    """

    state_schema: str
    emitted_schema: str

    def __call__(self, records: DataFrame, states: DataFrame) -> DataFrame: ...


def _result_schema(logic: KeyedLogic) -> StructType:
    return (
        StructType.fromDDL(_KEY_SCHEMA)
        .add("state", StructType.fromDDL(logic.state_schema))
        .add("emitted", StructType.fromDDL(logic.emitted_schema))
    )


class KeyedStateJob(StreamJob):
    """Apply keyed logic to every record with a non-null payload and emit its output exactly once."""

    def __init__(self, spark: SparkSession, at: Locations, logic: KeyedLogic):
        super().__init__(spark, at)
        self.logic = logic
        result_schema = _result_schema(logic)
        self.output = Table(spark, at.output, f"{_KEY_SCHEMA}, {logic.emitted_schema}")
        self.states = GroupedTable(
            spark,
            f"{at.state}/states",
            result_schema[:-1],
            KEY_COLUMNS,
            deleted=isnull("state"),
        )
        self._records = self.state.work_table("records", self.input_schema)
        self._outcome = self.state.work_table("outcome", result_schema)
        self._cursor = Cursor(self.state / "cursor")

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records = drop_null_payloads(
            self._cursor.advance(batch_df, batch_id)
        ).distinct()
        records = self._records.append(new_records, batch_id)
        states = materialize(self.states.read(before=batch_id, keys=records))
        # Write the result first, so output and state agree even if the logic is nondeterministic.
        result_df = self._outcome.append(self.logic(records, states), batch_id)
        output_df = result_df.where(col("emitted").isNotNull()).select(
            *KEY_COLUMNS, "emitted.*"
        )
        self.output.append(output_df, batch_id)
        # A null state is a tombstone that clears an account's old states, even if it has no new ones.
        new_states = result_df.where(col("state").isNotNull()).select(
            *KEY_COLUMNS, "state"
        )
        tombstones = states.select(*KEY_COLUMNS).distinct()
        self.states.merge(
            new_states.unionByName(tombstones, allowMissingColumns=True), batch_id
        )


@dataclass(frozen=True)
class BundlingLogic:
    """Keyed logic that emits each account's records in bundles of ``size``.

    It is implemented with scans, so even a single hot key is spread across many tasks. The state
    is the incomplete bundle, or otherwise the account's last record, which preserves the count.
    """

    size: int
    state_schema = "seq bigint, payload string, number bigint"
    emitted_schema = "seq bigint, payload string, bundle_no bigint, bundle_pos int, release_seq bigint"

    def __call__(self, records: DataFrame, states: DataFrame) -> DataFrame:
        stored_df = states.select(*KEY_COLUMNS, "state.*").withColumnRenamed(
            "number", "stored_number"
        )
        is_new = col("stored_number").isNull()
        row_number = coalesce("number_before", lit(0)) + col("new_records")
        is_bundle_end = row_number % self.size == 0
        queues = (
            order_within_groups(
                records.unionByName(stored_df, allowMissingColumns=True),
                KEY_COLUMNS,
                ["seq"],
            )
            .scan(
                number_before=latest(col("stored_number")),
                new_records=running_sum(is_new.cast("int")),
                next_seq=following(col("seq")),
            )
            .where(is_new | ~is_bundle_end)
            .scan(release_seq=upcoming(when(is_bundle_end, col("seq"))))
        )
        is_released = col("release_seq").isNotNull()
        state = struct("seq", "payload", row_number.alias("number"))
        emitted = struct(
            "seq",
            "payload",
            (floor_div(row_number - 1, self.size) + 1).alias("bundle_no"),
            ((row_number - 1) % self.size + 1).cast("int").alias("bundle_pos"),
            "release_seq",
        )
        return queues.rows.select(
            *KEY_COLUMNS,
            when(~is_released | col("next_seq").isNull(), state).alias("state"),
            when(is_released, emitted).alias("emitted"),
        )


@dataclass(frozen=True)
class PandasChunkLogic:
    """Keyed logic that wraps a Python function ``(state, records) -> (new state, records to emit)``.

    Each account's records are passed in ``seq`` order as pandas DataFrames of bounded size. The
    state is a dict, or None initially and after deletion. A stateful function cannot be
    parallelized, so one task handles all of an account's rows in a batch; limit the batch size to
    cap that work.
    """

    function: Callable[[dict | None, pd.DataFrame], tuple[dict | None, pd.DataFrame]]
    state_schema: str
    emitted_schema: str

    def __call__(self, records: DataFrame, states: DataFrame) -> DataFrame:
        schema = _result_schema(self)
        arrow_schema = to_arrow_schema(schema)
        function = self.function
        state_type, emitted_type = arrow_schema.types[-2:]

        def process_group(
            key: tuple, chunks: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            def build_result(states: pa.Array, emitted: pa.Array) -> pa.RecordBatch:
                key_arrays = [pa.repeat(value, len(states)) for value in key]
                return pa.record_batch([*key_arrays, states, emitted], arrow_schema)

            state = None
            for chunk in chunks:
                state = next(iter(chunk["state"].drop_null().to_pylist()), state)
                if input_rows := chunk.filter(chunk["state"].is_null()).drop_columns(
                    "state"
                ):
                    state, output_pdf = function(state, input_rows.to_pandas())
                    if len(output_pdf):
                        emitted = pa.RecordBatch.from_pandas(
                            output_pdf, pa.schema(emitted_type)
                        )
                        yield build_result(
                            pa.nulls(len(output_pdf), state_type),
                            emitted.to_struct_array(),
                        )
            yield build_result(pa.array([state], state_type), pa.nulls(1, emitted_type))

        merged_df = records.unionByName(states, allowMissingColumns=True)
        sorted_df = merged_df.repartition(*KEY_COLUMNS).sortWithinPartitions(
            *KEY_COLUMNS, "seq"
        )
        return sorted_df.groupBy(*KEY_COLUMNS).applyInArrow(process_group, schema)


@dataclass(frozen=True)
class PerRecordLogic:
    """Keyed logic that wraps a Python function ``(state, record) -> (new state, records to emit)``.

    States and records are dicts; the state is None initially and after deletion. Records are
    streamed in ``seq`` order, so memory is bounded, but one task handles all of an account's rows
    in a batch.
    """

    function: Callable[[dict | None, dict], tuple[dict | None, Iterable[dict]]]
    state_schema: str
    emitted_schema: str
    chunk_rows: int = 10_000

    def __call__(self, records: DataFrame, states: DataFrame) -> DataFrame:
        schema = _result_schema(self)
        arrow_schema = to_arrow_schema(schema)
        function = self.function
        chunk_rows = self.chunk_rows

        def process_rows(rows: Iterator[dict]) -> Iterator[dict]:
            for key, account_rows in groupby(
                rows, lambda row: {name: row[name] for name in KEY_COLUMNS}
            ):
                state = None
                for row in account_rows:
                    if (stored_state := row.pop("state")) is not None:
                        state = stored_state
                    else:
                        state, emitted = function(state, row)
                        yield from ({**key, "emitted": record} for record in emitted)
                yield {**key, "state": state}

        def process_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for chunk in chunks for row in chunk.to_pylist())
            for chunk in batched(process_rows(rows), chunk_rows):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        merged_df = records.unionByName(states, allowMissingColumns=True)
        return (
            merged_df.repartition(*KEY_COLUMNS)
            .sortWithinPartitions(*KEY_COLUMNS, "seq")
            .mapInArrow(process_partition, schema)
        )
