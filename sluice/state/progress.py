"""Input progress tracking by sequence number or event time."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros

from sluice.functions.times import micros
from sluice.plans.joins import broadcast_if_small
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import running_max
from sluice.sources import schemas
from sluice.sources.tables import Table
from sluice.state.folder import StateFolder
from sluice.state.steps import FINAL_BATCH

# How to handle a new record below its shard's highest seq: "stop" or "set_aside".
OUT_OF_ORDER_CONF = "spark.sluice.outOfOrder"

# Most duplicates arrive soon after the original, so search this many recent batches first.
_RECENT_BATCHES = 16

_MIN_LONG = -(2**63)
_MAX_LONG = 2**63 - 1


class OutOfOrderError(RuntimeError):
    """Raised when a non-duplicate record arrives after one with a higher ``seq``."""


class Cursor:
    """Tracks each shard's ``seq`` and ``ts`` high-water marks and every ``seq`` seen.

    Rows above the highest ``seq`` are new; only the rest are checked for duplicates. Unless
    ``any_order`` is set, an out-of-order row that is not a duplicate either fails the job or is
    quarantined in the ``strays`` table, depending on ``OUT_OF_ORDER_CONF``.

    Jobs that already store each batch's rows can pass that table as ``history`` to avoid
    maintaining a separate ``seen`` table.
    """

    def __init__(
        self,
        state: StateFolder,
        key: str = "shard bigint",
        any_order: bool = False,
        history: Table | None = None,
    ):
        self._state = state
        self._any_order = any_order
        self._keeps_list = history is None
        self._table = state.table(
            "ends", f"{key}, last_seq bigint, clock timestamp, lowest bigint"
        )
        self._seen = history or state.table("seen", f"{key}, seq bigint")
        self._key = self._table.schema.names[:-3]

    def advance(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Advance the cursor and return the rows not seen in any earlier batch."""
        return self._advance(batch_df, batch).drop("clock")

    def _advance(self, batch_df: DataFrame, batch: int) -> DataFrame:
        if self._keeps_list:
            self._seen.append(batch_df, batch)
        previous_df = self._table.read(before=batch).drop("lowest")
        offsets = batch_df.selectExpr(
            *self._key, "seq AS last_seq", "ts AS clock", "seq"
        )
        by_shard = previous_df.unionByName(offsets, allowMissingColumns=True).groupBy(
            *self._key
        )
        max_exprs = [F.max(name).alias(name) for name in ("last_seq", "clock")]
        current_df = self._table.replace(
            by_shard.agg(*max_exprs, F.min("seq").alias("lowest")), batch
        )
        if not self._table.live_batches(before=batch):
            return batch_df.withColumn("clock", lit(None).cast("timestamp"))

        previous_df = broadcast_if_small(previous_df)
        joined_df = batch_df.join(previous_df, self._key, "left")
        new_df = joined_df.where("last_seq IS NULL OR seq > last_seq")
        overlaps = (
            current_df.drop("last_seq")
            .join(previous_df, self._key)
            .where("lowest <= last_seq")
        )
        min_row = overlaps.orderBy("lowest").first()
        out_of_order_df = min_row and self._strays(
            joined_df.where("seq <= last_seq"), min_row.lowest, batch
        )
        if out_of_order_df is not None and self._any_order:
            new_df = new_df.unionByName(out_of_order_df)
        elif out_of_order_df is not None:
            self._refuse(out_of_order_df.select(*batch_df.columns), batch)
        return new_df.drop("last_seq")

    def _strays(
        self, candidates: DataFrame, min_seq: int, batch: int
    ) -> DataFrame | None:
        """Return the candidate rows not seen before, or None if all are duplicates."""
        join_keys = [*self._key, "seq"]
        live_ids = self._seen.live_batches(before=batch)
        for batch_ids in (live_ids[-_RECENT_BATCHES:], live_ids):
            seen_df = (
                self._seen.read_batches(batch_ids)
                .where(col("seq") >= min_seq)
                .select(*join_keys)
            )
            unseen_df = (
                candidates.select(*join_keys)
                .distinct()
                .join(seen_df.distinct(), join_keys, "anti")
            )
            if unseen_df.isEmpty():
                return None
        return candidates.join(unseen_df, join_keys, "semi")

    def _refuse(self, out_of_order_df: DataFrame, batch: int) -> None:
        if self._state.spark.conf.get(OUT_OF_ORDER_CONF, "stop") != "set_aside":
            example = out_of_order_df.select(*self._key, "seq").first().asDict()
            raise OutOfOrderError(
                f"the record {example} is new, but came after one with a higher seq; set "
                f"{OUT_OF_ORDER_CONF}=set_aside to keep such records in {self._state.path}/strays"
            )
        self._state.table("strays", out_of_order_df.schema).append(
            out_of_order_df, batch
        )


class ClockedCursor(Cursor):
    """A cursor that adds a ``clock`` column: the running maximum of ``ts`` within each shard."""

    def __init__(
        self,
        state: StateFolder,
        schema: str,
        key: str = "shard bigint",
        history: Table | None = None,
    ):
        super().__init__(state, key, history=history)
        self._clocked = state.work_table("clocked", f"{schema}, clock timestamp")

    def advance(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Advance the cursor and return the new records, deduplicated and materialized."""
        by_shard = order_within_groups(
            self._advance(batch_df, batch), self._key, ["seq"], batch_df
        ).distinct()
        with_clock = by_shard.scan(clock=running_max(greatest("ts", "clock")))
        return self._clocked.append(with_clock.rows, batch)

    def clocks(self, batch: int) -> DataFrame:
        """Return each shard's ``clock`` after the given batch."""
        return broadcast_if_small(
            self._table.read(before=batch + 1).drop("last_seq", "lowest")
        )


@dataclass(frozen=True)
class FinalizedBatch:
    """A batch's finalized rows and the watermark (microseconds) before which input is complete."""

    rows: DataFrame
    frontier: int

    def has_passed(self, ts: Column) -> Column:
        """Return whether the watermark is past ``ts``, so no more rows can be at or before it."""
        return unix_micros(ts) < self.frontier


class WatermarkBuffer:
    """Rebatches logs that arrive in global ``ts`` order so that no timestamp spans two batches.

    Rows within ``grace`` of the latest timestamp are buffered until the watermark passes them or
    the input ends. Rows that arrive behind the watermark are written to ``late`` for manual review.
    """

    def __init__(self, state: StateFolder, schema: str, grace: timedelta):
        self.late = state.table("late", schema)
        self._waiting = state.table("waiting", f"{schema}, frontier bigint")
        self._grace = micros(grace)

    def settle(self, batch_df: DataFrame, batch: int) -> FinalizedBatch:
        ts = unix_micros("ts")
        buffered_df = self._waiting.read(before=batch)
        df = buffered_df.unionByName(batch_df, allowMissingColumns=True)
        prev_watermark, min_ts, max_ts = df.agg(
            F.max("frontier"), F.min(ts), F.max(ts)
        ).first()
        watermark = prev_watermark = (
            _MIN_LONG if prev_watermark is None else prev_watermark
        )
        if max_ts is not None:
            watermark = max(prev_watermark, max_ts - self._grace)
            if min_ts < prev_watermark:
                self.late.append(batch_df.where(ts < prev_watermark), batch)
        if batch == FINAL_BATCH:
            watermark = _MAX_LONG
        # The latest row stays buffered, so there is always a row to persist the watermark on.
        pending_df = df.where(ts >= watermark).withColumn("frontier", lit(watermark))
        self._waiting.replace(pending_df, batch)
        return FinalizedBatch(
            df.where((ts >= prev_watermark) & (ts < watermark)).drop("frontier"),
            watermark,
        )


class FlagAudit(Table):
    """An audit table of every control update a job has received and the batch that first saw it.

    Batches use this snapshot, so retries are deterministic even if the control log has grown.
    """

    def __init__(self, state: StateFolder):
        super().__init__(
            state.spark, state.path, f"{schemas.CONTROL}, received_batch bigint"
        )

    def receive(self, updates: DataFrame, batch: int) -> DataFrame:
        """Merge and deduplicate updates, and return the control log as of this batch."""
        incoming_df = updates.withColumn("received_batch", lit(batch))
        by_update = (
            self.read(before=batch).unionByName(incoming_df).groupBy(*updates.columns)
        )
        first_seen_df = by_update.agg(F.min("received_batch").alias("received_batch"))
        return self.replace(first_seen_df, batch).drop("received_batch")
