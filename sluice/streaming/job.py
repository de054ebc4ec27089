"""Base classes for streaming jobs: storage locations and the start, stop and resume lifecycle."""

import time
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from threading import Event
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluice.plans.scratch import passing_scratch
from sluice.sources import schemas
from sluice.sources.files import Folder
from sluice.sources.logs import stream_log
from sluice.sources.tables import empty_dataframe
from sluice.state.folder import StateFolder
from sluice.state.steps import FINAL_BATCH, POSITION_COL, StepLimit, StepPlanner

_FINISHED_MARKER = "_FINISHED"
_POLL_SECONDS = 0.1


@dataclass(frozen=True, kw_only=True)
class Locations:
    """A job's input, output and state paths.

    ``control`` is the optional second input. A job that reads from a broker needs neither input.
    """

    input: str | None = None
    control: str | None = None
    output: str
    state: str


class StreamJob(ABC):
    """A streaming query that processes its input in numbered batches with an idempotent ``step``.

    A batch contains all input that has arrived since the previous one. ``max_files`` and
    ``max_rows`` split it into smaller batches without changing the result; see ``state.steps``.
    """

    input_schema = schemas.TRANSACTIONS
    reads_control = False
    reads_broker = False
    stores_input = False
    waits_for_end = False

    def __init__(self, spark: SparkSession, at: Locations):
        self.spark = spark
        self.at = at
        self.state = StateFolder(spark, at.state)
        self._steps = StepPlanner(self.state / "steps", self.stores_input)

    def source(self) -> DataFrame:
        return stream_log(self.spark, self.at.input, self.input_schema)

    def place(self, batch_df: DataFrame) -> DataFrame:
        """Add the ``POSITION_COL`` column used to split rows into batches."""
        return batch_df.withColumn(POSITION_COL, col("seq"))

    @abstractmethod
    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch. After a failure, it is retried with the same arguments."""

    def start(
        self,
        interval: timedelta | None = None,
        max_files: int | None = None,
        max_rows: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else with ``availableNow``."""
        state_dir = Folder(self.spark, self.at.state)
        checkpoint = state_dir / "checkpoint"
        if (state_dir / _FINISHED_MARKER).exists():
            raise RuntimeError(
                f"the job in {state_dir.path} was finished and takes no more input"
            )
        if not checkpoint.exists() and Folder(self.spark, self.at.output).glob("*"):
            raise FileExistsError(
                f"{self.at.output} was not written with the state {state_dir.path}"
            )
        source, limit = self._open(StepLimit(max_files, max_rows))
        writer = (
            source.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(partial(self._run_steps, limit))
        )
        if interval is None:
            return writer.trigger(availableNow=True).start()
        interval_ms = interval // timedelta(milliseconds=1)
        return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()

    def catch_up(
        self, max_files: int | None = None, max_rows: int | None = None
    ) -> Self:
        """Process all currently available input, then stop."""
        self.start(None, max_files, max_rows).awaitTermination()
        return self

    def run_until(
        self,
        stop_event: Event,
        interval: timedelta,
        max_files: int | None = None,
        max_rows: int | None = None,
        shutdown_timeout: timedelta = timedelta(seconds=10),
    ) -> Self:
        """Run until ``stop_event`` is set, then wait up to ``shutdown_timeout`` for the active batch."""
        query = self.start(interval, max_files, max_rows)
        while query.isActive and not stop_event.wait(_POLL_SECONDS):
            pass
        deadline = time.monotonic() + shutdown_timeout.total_seconds()
        while query.status["isTriggerActive"] and time.monotonic() < deadline:
            time.sleep(_POLL_SECONDS)
        error = query.exception()
        query.stop()
        if error:
            raise error
        return self

    def finish(self, max_files: int | None = None, max_rows: int | None = None) -> Self:
        """Process the remaining input and mark it ended, flushing records at the last timestamp."""
        state_dir = Folder(self.spark, self.at.state)
        if not (state_dir / _FINISHED_MARKER).exists():
            if self.waits_for_end:
                # The first micro-batch that has not started yet will read all remaining input.
                started_batch_ids = (
                    path.split("/")[-1]
                    for path in state_dir.glob("checkpoint/offsets/[0-9]*")
                )
                self._steps.end_with(max(map(int, started_batch_ids), default=-1) + 1)
            self.catch_up(max_files, max_rows)
            state_dir.touch(_FINISHED_MARKER)
        if self.waits_for_end and not self._steps.has_taken_the_last():
            self._run_step(
                empty_dataframe(self.spark, self.source().schema), FINAL_BATCH
            )
        return self

    def _open(self, limit: StepLimit) -> tuple[DataFrame, StepLimit]:
        """Return the source stream and the limit still to be applied to its micro-batches."""
        return self.source(), limit

    def _run_steps(
        self, limit: StepLimit, micro_batch_df: DataFrame, micro_batch_id: int
    ) -> None:
        with passing_scratch():
            for batch_df, batch_id in self._steps.of(
                micro_batch_df, micro_batch_id, limit, self.place
            ):
                self._run_step(batch_df, batch_id)

    def _run_step(self, batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch():
            self.step(batch_df, batch_id)
        self.state.clear_work()


class UnorderedJob(StreamJob):
    """A job that does not depend on row order, so its input can be batched by whole files."""

    def source(self, max_files: int | None = None) -> DataFrame:
        return stream_log(self.spark, self.at.input, self.input_schema, max_files)

    def _open(self, limit: StepLimit) -> tuple[DataFrame, StepLimit]:
        return self.source(limit.max_files), replace(limit, max_files=None)


class TwoStreamJob(StreamJob):
    """A job that unions two logs into one stream, tagging each row with ``is_control``."""

    control_schema = schemas.CONTROL
    reads_control = True

    def source(self) -> DataFrame:
        control_df = stream_log(self.spark, self.at.control, self.control_schema)
        return self.merge(super().source(), control_df)

    def place(self, batch_df: DataFrame) -> DataFrame:
        """Position control rows first, so no record is evaluated before all flags are read."""
        return batch_df.withColumn(POSITION_COL, when(~col("is_control"), col("seq")))

    @property
    def merged_schema(self) -> str:
        columns = dict.fromkeys(
            f"{self.input_schema}, {self.control_schema}".split(", ")
        )
        return ", ".join([*columns, "is_control boolean"])

    @staticmethod
    def merge(input_df: DataFrame, control_df: DataFrame) -> DataFrame:
        return input_df.withColumn("is_control", lit(False)).unionByName(
            control_df.withColumn("is_control", lit(True)), allowMissingColumns=True
        )

    def split(self, merged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split merged rows into input and control DataFrames, each with its original schema."""
        is_control = col("is_control")
        return (
            merged_df.where(~is_control).select(
                *StructType.fromDDL(self.input_schema).names
            ),
            merged_df.where(is_control).select(
                *StructType.fromDDL(self.control_schema).names
            ),
        )


class TimeOrderedJob(TwoStreamJob):
    """A job over two logs in combined ``ts`` order. Rows at the latest ``ts`` wait for more input."""

    waits_for_end = True

    def place(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(POSITION_COL, unix_micros("ts"))
