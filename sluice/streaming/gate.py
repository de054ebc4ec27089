"""Streaming gates that buffer records and release them later."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, when

from sluice.functions.flags import MatchRule, contains
from sluice.operators.control import GATE_KEY, Control, with_outage
from sluice.operators.gate import LEVEL, ReleasePolicy
from sluice.operators.records import drop_null_payloads
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import position
from sluice.plans.scratch import materialize
from sluice.sources import schemas
from sluice.sources.logs import read_control
from sluice.sources.tables import Table
from sluice.state.backlog import Backlog, IncrementalGate
from sluice.state.progress import ClockedCursor, Cursor, FlagAudit, WatermarkBuffer
from sluice.streaming.job import Locations, StreamJob, TimeOrderedJob, TwoStreamJob

_RECORD_SCHEMA = "shard bigint, seq bigint, account string, payload string"


class ControlledJob(StreamJob):
    """A job driven by the control log's global flag ``flag_key``, evaluated with a match rule."""

    reads_control = True

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        flag_key: str = GATE_KEY,
        rule: MatchRule = contains,
    ):
        super().__init__(spark, at)
        self.flag_key = flag_key
        self.rule = rule
        self.flag_audit = FlagAudit(self.state / "flag_audit")

    def control(self, batch_id: int, updates: DataFrame | None = None) -> Control:
        """Build a batch's ``Control`` from all updates so far, by default the full stored log."""
        if updates is None:
            updates = read_control(self.spark, self.at.control)
        return Control(
            self.flag_audit.receive(updates, batch_id), self.flag_key, self.rule
        )


class GateJob(ControlledJob):
    """Forward transactions, buffering them if the flag in effect at their ``ts`` closes the gate.

    Each shard must arrive in ``seq`` order. The output is ordered by ``release_seq`` and
    ``emit_pos`` within a shard, and every received row is also written to ``audit``.
    """

    stores_input = True
    held_schema = f"{schemas.TRANSACTIONS}, received_batch bigint"
    output_schema = f"{_RECORD_SCHEMA}, release_seq bigint, emit_pos bigint, out_ts timestamp, received_batch bigint"

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        policy: ReleasePolicy = LEVEL,
        flag_key: str = GATE_KEY,
        rule: MatchRule = contains,
    ):
        super().__init__(spark, at, flag_key, rule)
        self.output = self._released = Table(spark, at.output, self.output_schema)
        self.audit = self.state.table("audit", schemas.TRANSACTIONS)
        self._cursor = self._open_cursor()
        self._gate = IncrementalGate(self.state / "gate", self.held_schema, policy)
        self.backlog = self._gate.backlog

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        self._relay(batch_df, self.control(batch_id), batch_id)

    def held(self) -> DataFrame:
        """Return the buffered records with their per-account ``queue_pos``, reading only job state."""
        queues = order_within_groups(self.backlog.read(), ["shard", "account"], ["seq"])
        return queues.scan(queue_pos=position()).rows

    def ledger(self) -> DataFrame:
        """Reconcile counts per shard: every received row is a duplicate, skipped, emitted or held.

        ``unaccounted`` is 0 unless records were excluded for arriving out of ``seq`` order.
        Read the result while the job is stopped.
        """
        counts = (
            self.audit.read()
            .groupBy(
                "shard", "seq", col("payload").isNull().cast("bigint").alias("skipped")
            )
            .agg(count("*").alias("received"), (count("*") - 1).alias("copies"))
        )
        for name, df in (
            ("emitted", self.output.read()),
            ("held", self.backlog.read()),
        ):
            indicators = df.select("shard", lit(1).alias(name))
            counts = counts.unionByName(indicators, allowMissingColumns=True)
        status_cols = ["copies", "skipped", "emitted", "held"]
        sum_exprs = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ["received", *status_cols]
        ]
        shard_totals = counts.groupBy("shard").agg(*sum_exprs)
        return shard_totals.withColumn(
            "unaccounted", col("received") - sum(map(col, status_cols))
        )

    def _open_cursor(self) -> Cursor:
        return Cursor(self.state / "cursor", history=self.audit)

    def _relay(self, transactions: DataFrame, control: Control, batch_id: int) -> None:
        audited_df = self.audit.append(transactions, batch_id)
        records = self._judge(audited_df, control, batch_id).withColumn(
            "received_batch", lit(batch_id)
        )
        self._gate.relay(records, batch_id, audited_df, self._released, self._out_ts())

    def _judge(
        self, audited_df: DataFrame, control: Control, batch_id: int
    ) -> DataFrame:
        """Return the batch's new records with non-null payloads, adding the ``closed`` column."""
        return control.admit(self._cursor.advance(audited_df, batch_id))

    def _out_ts(self) -> Column:
        return col("release_ts")


class WallClockGateJob(GateJob):
    """A processing-time gate, whose output depends on when it runs.

    Each batch is evaluated against the latest published flag, and replayed records get the
    wall-clock timestamp.
    """

    def _judge(
        self, audited_df: DataFrame, control: Control, batch_id: int
    ) -> DataFrame:
        return control.admit_now(self._cursor.advance(audited_df, batch_id))

    def _out_ts(self) -> Column:
        is_direct = col("seq") == col("release_seq")
        return when(is_direct, col("ts")).otherwise(current_timestamp())


class ArrivalGateJob(TwoStreamJob, GateJob):
    """A gate over two live streams, where a flag takes effect on arrival and is not retroactive.

    A row's arrival time is the running maximum of ``ts`` in its log or shard, including that row.
    """

    held_schema = f"{GateJob.held_schema}, record_ts timestamp"

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        transactions, updates = self.split(batch_df)
        self._relay(
            transactions, self.control(batch_id, updates).as_received(), batch_id
        )

    def _open_cursor(self) -> Cursor:
        return ClockedCursor(
            self.state / "cursor", self.input_schema, history=self.audit
        )

    def _judge(
        self, audited_df: DataFrame, control: Control, batch_id: int
    ) -> DataFrame:
        new_records = self._cursor.advance(audited_df, batch_id)
        arrival_time_df = new_records.withColumns(
            {"record_ts": col("ts"), "ts": col("clock")}
        )
        return control.admit(arrival_time_df)

    def _out_ts(self) -> Column:
        is_direct = col("seq") == col("release_seq")
        return when(is_direct, col("record_ts")).otherwise(col("release_ts"))


class ReopeningGateJob(TimeOrderedJob, ControlledJob):
    """A gate that flushes every shard on reopening, so records are not stuck on idle shards.

    Both logs must arrive in combined ``ts`` order, within a tolerance of ``grace``.
    """

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        flag_key: str = GATE_KEY,
        rule: MatchRule = contains,
        grace: timedelta = timedelta(0),
    ):
        super().__init__(spark, at, flag_key, rule)
        self.output = Table(
            spark, at.output, f"{_RECORD_SCHEMA}, out_ts timestamp, emit_pos bigint"
        )
        self.frontier = WatermarkBuffer(
            self.state / "frontier", self.merged_schema, grace
        )
        self.backlog = Backlog(
            self.state / "backlog",
            f"{schemas.TRANSACTIONS}, outage_start timestamp",
            scope=["outage_start"],
        )

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        transactions, updates = self.split(
            self.frontier.settle(batch_df, batch_id).rows
        )
        outages = self.control(batch_id, updates).outages()
        records = with_outage(drop_null_payloads(transactions), outages, transactions)
        in_outage = col("outage_start").isNotNull()
        has_ended = col("outage_end").isNotNull()
        drained_df = self.backlog.turn_over(
            records.where(in_outage & ~has_ended).distinct(),
            outages.where(has_ended),
            batch_id,
        )
        released_df = materialize(records.where(has_ended).unionByName(drained_df))
        release_groups = order_within_groups(
            released_df, ["shard", "outage_end"], ["account", "seq"]
        ).distinct()
        output_df = release_groups.scan(emit_pos=position()).rows.unionByName(
            records.where(~in_outage).distinct(), allowMissingColumns=True
        )
        self.output.append(
            output_df.withColumn("out_ts", coalesce("outage_end", "ts")), batch_id
        )
