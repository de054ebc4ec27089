"""Streaming jobs that monitor a gate: metrics, backlog alerts, timeouts and heavy hitters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sluice.functions.flags import MatchRule, contains
from sluice.functions.payloads import byte_size
from sluice.functions.times import period_start, shift_timestamp
from sluice.operators.control import GATE_KEY
from sluice.operators.delivery import with_next_delivery
from sluice.operators.gate import LEVEL, assign_releases
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import running_min, running_sum
from sluice.plans.scratch import materialize
from sluice.sources import schemas
from sluice.sources.tables import KeyedTable, Table
from sluice.state.progress import Cursor, WatermarkBuffer
from sluice.streaming.gate import ControlledJob
from sluice.streaming.job import UnorderedJob, Locations, TimeOrderedJob

ALERT_DEPTHS = [10**power for power in range(1, 19)]


class GateMetricsJob(ControlledJob):
    """Aggregate passed and held traffic per shard and window; late rows update their own window."""

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        period: timedelta = timedelta(minutes=5),
        flag_key: str = GATE_KEY,
        rule: MatchRule = contains,
    ):
        super().__init__(spark, at, flag_key, rule)
        self.period = period
        self.output = KeyedTable(
            spark,
            at.output,
            "shard bigint, window_start timestamp, passed bigint, held bigint, held_bytes bigint",
            key=["shard", "window_start"],
        )
        self._cursor = Cursor(self.state / "cursor", any_order=True)

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = self.output.key
        is_closed = col("closed")
        sum_exprs = [
            F.sum(name).alias(name) for name in ("passed", "held", "held_bytes")
        ]
        records = self.control(batch_id).admit(self._cursor.advance(batch_df, batch_id))
        increments = records.select(
            "shard",
            "seq",
            period_start(col("ts"), self.period).alias("window_start"),
            (~is_closed).cast("bigint").alias("passed"),
            is_closed.cast("bigint").alias("held"),
            when(is_closed, byte_size(col("payload"))).otherwise(0).alias("held_bytes"),
        ).distinct()
        batch_totals = materialize(increments.groupBy(*key_cols).agg(*sum_exprs))
        combined = batch_totals.unionByName(
            self.output.read(before=batch_id, keys=batch_totals)
        )
        self.output.merge(combined.groupBy(*key_cols).agg(*sum_exprs), batch_id)


class BacklogAlertJob(ControlledJob):
    """Alert when a shard's backlog depth reaches 10, 100, 1,000, etc., without storing payloads."""

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        flag_key: str = GATE_KEY,
        rule: MatchRule = contains,
    ):
        super().__init__(spark, at, flag_key, rule)
        record_schema = "shard bigint, seq bigint, ts timestamp"
        alert_schema = (
            f"{record_schema}, depth bigint, first_seq bigint, backlog_bytes bigint"
        )
        weight_schema = (
            f"{record_schema}, release_seq bigint, count bigint, bytes bigint"
        )
        self.output = Table(spark, at.output, alert_schema)
        self._weights = self.state.table("weights", weight_schema)
        self._cursor = Cursor(self.state / "cursor")

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        records = self.control(batch_id).admit(self._cursor.advance(batch_df, batch_id))
        weighted = records.withColumns(
            {"count": lit(1), "bytes": byte_size(col("payload"))}
        )
        combined = weighted.unionByName(
            self._carried(batch_id), allowMissingColumns=True
        )
        held = assign_releases(combined, LEVEL, batch_df).where("closed")
        backlogs = order_within_groups(
            self._weights.replace(held, batch_id), ["shard", "release_seq"], ["seq"]
        )
        running_totals = backlogs.scan(
            depth=running_sum(col("count")),
            first_seq=running_min(col("seq")),
            backlog_bytes=running_sum(col("bytes")),
        )
        is_alert = col("depth").isin(ALERT_DEPTHS) & col("ts").isNotNull()
        self.output.append(running_totals.rows.where(is_alert), batch_id)

    def _carried(self, batch_id: int) -> DataFrame:
        """Sum each shard's pending count and bytes into one closed record with no ``ts``."""
        pending = self._weights.read(before=batch_id).where(col("release_seq").isNull())
        return pending.groupBy("shard").agg(
            F.min("seq").alias("seq"),
            lit(True).alias("closed"),
            F.sum("count").alias("count"),
            F.sum("bytes").alias("bytes"),
        )


class DeliveryTimeoutJob(TimeOrderedJob):
    """Report transactions with no match in the delivery log (``control``) within the timeout.

    Both logs must arrive in combined ``ts`` order, to within ``grace``. A transaction is
    kept in state only until it is delivered or the delivery log advances past its deadline.
    """

    control_schema = schemas.TRANSACTIONS

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        timeout: timedelta = timedelta(minutes=5),
        grace: timedelta = timedelta(0),
    ):
        super().__init__(spark, at)
        self.timeout = timeout
        alert_schema = (
            "shard bigint, seq bigint, ts timestamp, account string, deadline timestamp"
        )
        self.output = Table(spark, at.output, alert_schema)
        self.frontier = WatermarkBuffer(
            self.state / "frontier", self.merged_schema, grace
        )
        self._clock = self.state.table("delivery_clock", "ts timestamp")
        self._undelivered = self.state.table(
            "undelivered", f"{alert_schema}, payload string, overdue boolean"
        )

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        finalized = self.frontier.settle(batch_df, batch_id)
        delivery_times = self._clock.read(before=batch_id).union(
            batch_df.where("is_control").select("ts")
        )
        max_delivery_ts = self._clock.replace(
            delivery_times.agg(F.max("ts").alias("ts")), batch_id
        ).scalar()

        deadline = shift_timestamp(col("ts"), self.timeout)
        is_overdue = coalesce(
            deadline < max_delivery_ts, lit(False)
        ) & finalized.has_passed(deadline)
        pending = self.undecided(batch_id).withColumn("is_control", lit(False))
        combined = finalized.rows.unionByName(pending.select(*finalized.rows.columns))
        undelivered = with_next_delivery(combined, "is_control").where(
            col("delivered_ts").isNull() | (col("delivered_ts") > deadline)
        )
        with_status = undelivered.withColumns(
            {"deadline": deadline, "overdue": is_overdue}
        )
        self.output.append(
            self._undelivered.replace(with_status, batch_id).where("overdue"), batch_id
        )

    def undecided(self, before: int | None = None) -> DataFrame:
        """Return undelivered transactions whose deadline the delivery log has not yet passed."""
        return self._undelivered.read(before).where(~col("overdue"))


class HeavyAccountsJob(UnorderedJob):
    """Track the most frequent accounts (heavy hitters) with a fixed number of counters.

    Uses the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): add each
    batch's exact counts, then subtract the largest count that no longer fits from every counter.
    Estimates never overcount, and undercount by at most the total divided by ``counters``.
    """

    def __init__(self, spark: SparkSession, at: Locations, counters: int = 1000):
        super().__init__(spark, at)
        self.counters = counters
        schema = "account string, estimated_count bigint, total_count bigint"
        self.output = Table(spark, at.output, schema)

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        count = col("estimated_count")
        summary = self.output.read(before=batch_id)
        accounts = batch_df.where(col("account").isNotNull()).select("account", lit(1))
        total = accounts.count() + (summary.agg(F.max("total_count")).first()[0] or 0)
        top_accounts = (
            summary.drop("total_count")
            .union(accounts)
            .groupBy("account")
            .agg(F.sum(count).alias("estimated_count"))
            .orderBy(count.desc(), "account")
            .limit(self.counters)
        )
        is_full = F.count("*") == self.counters
        decrement = top_accounts.agg(when(is_full, F.min(count)).otherwise(0)).scalar()
        updated_cols = {"estimated_count": count - decrement, "total_count": lit(total)}
        self.output.replace(top_accounts.withColumns(updated_cols), batch_id)

    def heavy(self, share: float = 0.01) -> DataFrame:
        """Return every account that may have at least the given ``share`` of all records."""
        min_count = col("total_count") * (share - 1 / self.counters)
        return self.output.read().where(col("estimated_count") >= min_count)
