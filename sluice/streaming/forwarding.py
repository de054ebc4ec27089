"""Streaming gates with no backlog of their own: blocked records are dropped or sent to a buffer."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from threading import Event
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from sluice.functions.flags import INACTIVE, MatchRule, contains, exact_active
from sluice.operators.control import GATE_KEY, Control
from sluice.operators.records import stamp
from sluice.sources import schemas
from sluice.sources.tables import Table
from sluice.state.progress import Cursor
from sluice.streaming.gate import ControlledJob
from sluice.streaming.job import Locations, TwoStreamJob


@dataclass(frozen=True)
class Clock:
    """Time semantics: which flag applies to a record, and which timestamp the record is given."""

    name: str
    admit: Callable[[Control, DataFrame], DataFrame]
    time: Callable[[], Column]


RECORD_TIME = Clock("record", Control.admit, lambda: col("ts"))
WALL_CLOCK = Clock("wall", Control.admit_now, current_timestamp)

CLOCKS = {clock.name: clock for clock in (RECORD_TIME, WALL_CLOCK)}


class DropGateJob(ControlledJob):
    """Permanently drop transactions while the gate is closed; timestamp and forward the rest."""

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        flag_key: str = GATE_KEY,
        rule: MatchRule = exact_active,
        clock: Clock = RECORD_TIME,
    ):
        super().__init__(spark, at, flag_key, rule)
        self.clock = clock
        self.output = Table(spark, at.output, schemas.STAMPED)
        self._cursor = Cursor(self.state / "cursor")

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = self.clock.admit(
            self.control(batch_id), self._cursor.advance(batch_df, batch_id)
        )
        allowed_df = (
            flagged_df.where(~col("closed")).select(*batch_df.columns).distinct()
        )
        self.output.append(stamp(allowed_df, self.clock.time()), batch_id)
        self._turn_away(
            flagged_df.where("closed").select(*batch_df.columns).distinct(), batch_id
        )

    def _turn_away(self, blocked_df: DataFrame, batch_id: int) -> None:
        """Hook for records blocked by a closed gate. This implementation drops them."""


class DivertJob(DropGateJob):
    """Forward records like ``DropGateJob``, but write blocked records to ``buffer``."""

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        buffer: str,
        flag_key: str = GATE_KEY,
        rule: MatchRule = contains,
        clock: Clock = RECORD_TIME,
    ):
        super().__init__(spark, at, flag_key, rule, clock)
        self.buffer = Table(spark, buffer, schemas.TRANSACTIONS)

    def _turn_away(self, blocked_df: DataFrame, batch_id: int) -> None:
        self.buffer.append(blocked_df, batch_id)


class ReplayJob(TwoStreamJob, ControlledJob):
    """Timestamp and forward buffered records whenever the latest flag is exactly INACTIVE.

    The control log is also streamed, so reopening the gate replays ``waiting`` without new records.
    """

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        flag_key: str = GATE_KEY,
        clock: Clock = RECORD_TIME,
    ):
        super().__init__(spark, at, flag_key)
        self.clock = clock
        self.output = Table(spark, at.output, schemas.STAMPED)
        self.waiting = self.state.table("waiting", schemas.TRANSACTIONS)

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        buffered_df, updates = self.split(batch_df)
        if self.control(batch_id, updates).current_flag() != INACTIVE:
            self.waiting.append(buffered_df, batch_id)
            return
        replay_df = self.waiting.read(before=batch_id).unionByName(buffered_df)
        self.output.append(stamp(replay_df, self.clock.time()), batch_id)
        self.waiting.replace(buffered_df.limit(0), batch_id)


class BufferGate:
    """A ``DivertJob`` and its downstream ``ReplayJob``, with one output partitioned by ``route``."""

    reads_control = True
    reads_broker = False

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        flag_key: str = GATE_KEY,
        clock: Clock = RECORD_TIME,
    ):
        def get_locations(route: str) -> Locations:
            return replace(
                at, output=f"{at.output}/route={route}", state=f"{at.state}/{route}"
            )

        buffer = f"{at.state}/buffer"
        self.divert = DivertJob(
            spark, get_locations("direct"), buffer, flag_key, clock=clock
        )
        self.replay = ReplayJob(
            spark, replace(get_locations("replayed"), input=buffer), flag_key, clock
        )

    def catch_up(
        self, max_files: int | None = None, max_rows: int | None = None
    ) -> Self:
        if self.divert.catch_up(max_files, max_rows).buffer.batches():
            self.replay.catch_up()
        return self

    # No records wait for the end of the input, so no final flush is needed.
    finish = catch_up

    def run_until(
        self,
        stop_event: Event,
        interval: timedelta,
        max_files: int | None = None,
        max_rows: int | None = None,
    ) -> Self:
        """Process available input until ``stop_event`` is set, waiting ``interval`` between runs."""
        while not stop_event.is_set():
            self.catch_up(max_files, max_rows)
            stop_event.wait(interval.total_seconds())
        return self

    def routes(self) -> DataFrame:
        """Return every record with its ``route``: ``direct``, ``replayed`` or still ``buffered``."""
        buffered_df = self.replay.waiting.read().withColumnRenamed(
            "payload", "out_value"
        )
        return (
            self.divert.output.read()
            .withColumn("route", lit("direct"))
            .unionByName(self.replay.output.read().withColumn("route", lit("replayed")))
            .unionByName(buffered_df.withColumn("route", lit("buffered")))
        )
