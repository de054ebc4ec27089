"""Stream-stream joins between transactions and flag events for the same account."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros

from sluice.functions.envelopes import build_envelope
from sluice.functions.flags import ignore_case
from sluice.functions.times import micros, shift_timestamp
from sluice.operators.gate import EDGE_HOLD, order_releases
from sluice.operators.joins import INTERVAL_JOIN_TOLERANCE, interval_join
from sluice.operators.sequencing import assign_next_seq, end_positions
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import running_max
from sluice.plans.scratch import materialize
from sluice.sources import schemas
from sluice.sources.tables import Table
from sluice.state.backlog import IncrementalGate
from sluice.state.progress import ClockedCursor, WatermarkBuffer
from sluice.state.steps import POSITION_COL
from sluice.streaming.job import Locations, TimeOrderedJob, TwoStreamJob

_PAIR_SCHEMA = "shard bigint, seq bigint, flag_seq bigint, account string"


class _PairingJob(TwoStreamJob):
    """Base join job that buffers, in ``recent``, rows of both logs that may match a future row."""

    control_schema = schemas.ACCOUNT_FLAGS

    def __init__(self, spark: SparkSession, at: Locations, tolerance: timedelta):
        super().__init__(spark, at)
        self.tolerance = tolerance
        self.recent = self.state.table("recent", self.merged_schema)

    def _new_pairs(self, buffered_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the joined pairs in which at least one side comes from ``new_df``."""
        combined = buffered_df.unionByName(
            new_df.withColumn("fresh", lit(True)), allowMissingColumns=True
        )
        transactions = combined.where("NOT is_control").drop("is_control", "flag")
        flags = combined.where("is_control").withColumnRenamed("fresh", "fresh_flag")
        pairs = interval_join(
            transactions, flags, self.tolerance, carried=["fresh_flag"]
        )
        return pairs.where("fresh OR fresh_flag")


class IntervalJoinJob(_PairingJob):
    """Join streaming transactions to account flags, dropping late rows whose window has closed.

    Lateness is evaluated per record against the stream time of its own log and shard. A Spark
    watermark is global and advances per micro-batch, so it would make results depend on batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        tolerance: timedelta = INTERVAL_JOIN_TOLERANCE,
    ):
        super().__init__(spark, at, tolerance)
        self.output = Table(
            spark, at.output, f"{_PAIR_SCHEMA}, pair_ts timestamp, envelope string"
        )
        self._cursor = ClockedCursor(
            self.state / "cursor",
            self.merged_schema,
            "is_control boolean, shard bigint",
        )

    def place(self, batch_df: DataFrame) -> DataFrame:
        """Position rows by shard stream time, preserving ``seq`` order and aligning both logs."""
        shards = order_within_groups(
            batch_df, ["is_control", "shard"], ["seq"]
        ).distinct()
        return materialize(
            shards.scan(**{POSITION_COL: running_max(unix_micros("ts"))}).rows
        )

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        with_clock = self._cursor.advance(batch_df, batch_id)
        new_df = with_clock.where(
            shift_timestamp(col("ts"), self.tolerance) >= col("clock")
        ).drop("clock")
        buffered_df = self.recent.read(before=batch_id)
        pairs = self._new_pairs(
            buffered_df.where(self._is_within_reach(new_df)), new_df
        )
        envelope = build_envelope(col("flag"), col("payload"))
        self.output.append(pairs.withColumn("envelope", envelope), batch_id)

        clocks = self._cursor.clocks(batch_id)
        retained_df = self._still_pairable(new_df, clocks)
        if self.recent.is_worth_rewriting(retained_df, batch_id):
            self.recent.replace(
                self._still_pairable(buffered_df.unionByName(new_df), clocks), batch_id
            )
        else:
            self.recent.append(retained_df, batch_id)

    def _is_within_reach(self, new_df: DataFrame) -> Column:
        """Build a scan predicate for buffered rows in the join range of the other log's new rows."""
        ts_micros = unix_micros("ts")
        tolerance_micros = micros(self.tolerance)
        in_range = lit(False)
        time_ranges = new_df.groupBy("is_control").agg(
            F.min(ts_micros), F.max(ts_micros)
        )
        for side, min_ts, max_ts in time_ranges.collect():
            bounds = (
                timestamp_micros(lit(bound))
                for bound in (min_ts - tolerance_micros, max_ts + tolerance_micros)
            )
            in_range |= (col("is_control") != side) & col("ts").between(*bounds)
        return in_range

    def _still_pairable(self, df: DataFrame, clocks: DataFrame) -> DataFrame:
        # The other log's rows can arrive one tolerance late and match one tolerance further back.
        other_clocks = clocks.withColumn("is_control", ~col("is_control"))
        clock = col("clock")
        can_match = clock.isNull() | (
            shift_timestamp(col("ts"), 2 * self.tolerance) >= clock
        )
        retained_df = df.join(other_clocks, ["is_control", "shard"], "left").where(
            can_match
        )
        return retained_df.sortWithinPartitions("ts")


class WindowedGateJob(TimeOrderedJob, _PairingJob):
    """Interval-join transactions to flags and hold each pair until the shard's next falling edge.

    Both logs must arrive in combined ``ts`` order, to within ``grace``.
    """

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        tolerance: timedelta = INTERVAL_JOIN_TOLERANCE,
        grace: timedelta = timedelta(0),
    ):
        super().__init__(spark, at, tolerance)
        ordering_fields = "pair_no bigint, release_no bigint, emit_pos bigint"
        source_fields = "txn_seq bigint, flag_seq bigint"
        self.output = Table(
            spark, at.output, f"{_PAIR_SCHEMA}, payload string, {ordering_fields}"
        )
        self.frontier = WatermarkBuffer(
            self.state / "frontier", self.merged_schema, grace
        )
        self._pairs = self.state.work_table(
            "pairs",
            f"shard bigint, ts timestamp, earlier_ts timestamp, {source_fields}, "
            "account string, payload string, closed boolean",
        )
        record_schema = f"{schemas.TRANSACTIONS}, {source_fields}"
        self._numbered = self.state.work_table(
            "numbered", f"{record_schema}, closed boolean"
        )
        self._gate = IncrementalGate(self.state / "gate", record_schema, EDGE_HOLD)

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        finalized = self.frontier.settle(batch_df, batch_id)
        buffered_df = self.recent.read(before=batch_id)
        pairs = self._pairs.append(
            self._as_records(self._new_pairs(buffered_df, finalized.rows)), batch_id
        )
        is_expired = finalized.has_passed(shift_timestamp(col("ts"), self.tolerance))
        self.recent.replace(
            buffered_df.unionByName(finalized.rows).where(~is_expired), batch_id
        )

        ordered_pairs = order_within_groups(
            pairs, ["shard"], ["ts", "earlier_ts", "txn_seq", "flag_seq"]
        )
        sequenced = assign_next_seq(
            ordered_pairs, end_positions(self._gate.tails(batch_id), "last_seq")
        )
        records = self._numbered.append(sequenced, batch_id)
        released = order_releases(
            self._gate.advance(records, batch_id, records), EDGE_HOLD
        )
        one_based_cols = {
            "pair_no": col("seq") + 1,
            "release_no": col("release_seq") + 1,
        }
        self.output.append(
            released.withColumns({**one_based_cols, "seq": col("txn_seq")}), batch_id
        )

    @staticmethod
    def _as_records(pairs: DataFrame) -> DataFrame:
        return pairs.withColumnRenamed("seq", "txn_seq").withColumns(
            {
                "earlier_ts": least("ts", "flag_ts"),
                "ts": col("pair_ts"),
                "closed": ignore_case(col("flag")),
            }
        )
