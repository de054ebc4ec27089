"""Batch gate jobs: full history, incremental loads, restatement and deployment takeover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sluice.functions.flags import MatchRule, contains, coalesce_inactive
from sluice.operators import sequencing
from sluice.operators.control import GATE_KEY, Control
from sluice.operators.gate import (
    LEVEL,
    ReleasePolicy,
    assign_releases,
    order_drains,
    order_releases,
    status,
)
from sluice.operators.records import drop_null_payloads
from sluice.operators.stores import get_stored_items
from sluice.sources import schemas
from sluice.sources.logs import read_control, read_log, read_transactions
from sluice.sources.tables import StagedWrite, KeyedTable, Table, save_partitions
from sluice.state.backlog import IncrementalGate
from sluice.state.folder import StateFolder
from sluice.state.progress import Cursor

# Base sequence number for restored items, so that they sort before every log record.
_RESTORED_SEQ = -(2**63)


def gate_history(
    spark: SparkSession,
    input: str,
    control: str,
    output: str,
    policy: ReleasePolicy = LEVEL,
    flag_key: str = GATE_KEY,
    rule: MatchRule = contains,
) -> DataFrame:
    """Run the gate over an entire log and write the released and held records.

    They go to the ``output`` and ``backlog`` tables in the output folder. Only records released
    as part of a group are written a second time, once their order is known.
    """
    transactions = read_transactions(spark, input)
    records = Control(read_control(spark, control), flag_key, rule).admit(transactions)
    is_single_release = col("is_alone")
    is_held = col("release_seq").isNull()
    results = assign_releases(records, policy, transactions).select(
        *transactions.columns,
        coalesce_inactive(col("flag")).alias("flag"),
        status().alias("status"),
        "release_seq",
        col("release_ts").alias("out_ts"),
        when(is_single_release, 1).cast("bigint").alias("emit_pos"),
        when(is_single_release, "output")
        .when(is_held, "backlog")
        .otherwise("drains")
        .alias("part"),
    )
    with StagedWrite(results, output) as staged:
        staged.add(
            "output", order_drains(staged.read().where("part = 'drains'"), policy)
        )
        return save_partitions(staged, output, "output", "backlog")


class IncrementalGateLoader:
    """Run the gate in incremental loads, numbered from 1, upserting into a ``statuses`` table."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        policy: ReleasePolicy = LEVEL,
    ):
        self.statuses = KeyedTable(
            spark,
            output,
            "shard bigint, seq bigint, account string, status string, first_load int, "
            "release_seq bigint, release_load int",
            key=["shard", "seq"],
        )
        record_schema = (
            "shard bigint, seq bigint, ts timestamp, account string, first_load int"
        )
        self._state = StateFolder(spark, state)
        self._gate = IncrementalGate(self._state / "gate", record_schema, policy)
        self._cursor = Cursor(self._state / "cursor", history=self.statuses)

    def apply(self, load: int, transactions: DataFrame, control: Control) -> None:
        """Insert a load's records and update the pending records that it releases."""
        expected_load = max(self.statuses.next_batch(), 1)
        if load < expected_load:
            return
        if load > expected_load:
            raise ValueError(
                f"load {expected_load} has to be applied before load {load}"
            )
        transactions = drop_null_payloads(transactions)
        records = control.admit(self._cursor.advance(transactions, load))
        released = self._gate.advance(
            records.withColumn("first_load", lit(load)), load, transactions
        )
        pending = self._gate.decisions(load).where(col("release_seq").isNull())
        changes = released.withColumn("release_load", lit(load)).unionByName(
            pending, allowMissingColumns=True
        )
        self.statuses.merge(changes.withColumn("status", status()), load)
        self._state.clear_work()


def gate_load(
    spark: SparkSession,
    input: str,
    control: str,
    output: str,
    state: str,
    load: int,
    policy: ReleasePolicy = LEVEL,
    flag_key: str = GATE_KEY,
    rule: MatchRule = contains,
) -> DataFrame:
    """Run the gate on one incremental load and return the updated status table."""
    loader = IncrementalGateLoader(spark, output, state, policy)
    control_log = read_control(spark, control)
    loader.apply(
        load, read_transactions(spark, input), Control(control_log, flag_key, rule)
    )
    return loader.statuses.read()


class GateResults(KeyedTable):
    """Table of each transaction's ``release_seq`` that can be restated for late-arriving flags."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "shard bigint, seq bigint, ts timestamp, account string, release_seq bigint"
        )
        super().__init__(spark, f"{path}/results", schema, key=["shard", "seq"])
        self.corrections = Table(
            spark, f"{path}/corrections", f"{schema}, old_release_seq bigint"
        )

    def compute(self, transactions: DataFrame, control: Control) -> None:
        """Compute and store the results for an entire log using the currently known flags."""
        self.replace(assign_releases(control.admit(transactions), LEVEL, transactions))

    def restate(self, control: Control) -> DataFrame:
        """Re-evaluate stored records against an updated control log and upsert the changed rows.

        Does not reread the input log. Returns the corrections, which are also persisted.
        """
        batch = self.next_batch()
        previous = self.read().withColumnRenamed("release_seq", "old_release_seq")
        source = self.read_batches(self.live_batches())
        restated = assign_releases(
            control.attach(previous, source=source), LEVEL, source
        )
        changed = restated.where(~col("release_seq").eqNullSafe(col("old_release_seq")))
        corrections = self.corrections.append(changed, batch)
        self.merge(corrections, batch)
        return corrections


def restate_results(
    spark: SparkSession,
    input: str,
    control: str,
    output: str,
    flag_key: str = GATE_KEY,
    rule: MatchRule = contains,
) -> DataFrame:
    """Store gate results on the first run; restate them for late-arriving flags on later runs."""
    results = GateResults(spark, output)
    gate_control = Control(read_control(spark, control), flag_key, rule)
    if results.batches():
        results.restate(gate_control)
    else:
        results.compute(read_transactions(spark, input), gate_control)
    return results.read()


class Takeover:
    """Resume a stopped deployment's gate from its store changelog and read positions."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        self.output = Table(
            spark,
            output,
            "shard bigint, release_seq bigint, emit_pos bigint, account string, payload string, "
            "seq bigint",
        )
        self._state = StateFolder(spark, state)
        self.positions = self._state.table("positions", schemas.POSITIONS)
        self._gate = IncrementalGate(self._state / "gate", schemas.TRANSACTIONS, LEVEL)

    def restore(self, changelog: DataFrame, positions: DataFrame) -> None:
        """Restore the previous backlog and positions as run 0. No-op if already restored."""
        if self.positions.batches():
            return
        items = get_stored_items(changelog).withColumns(
            {"seq": col("item_pos") + _RESTORED_SEQ, "ts": lit(None).cast("timestamp")}
        )
        self._gate.backlog.turn_over(
            items, drains=items.select("shard").limit(0), batch=0
        )
        self.positions.replace(positions, 0)

    def resume(self, transactions: DataFrame, control: Control) -> DataFrame:
        """Run the gate from the saved positions and return the records emitted by this run."""
        batch = self.positions.next_batch()
        if batch == 0:
            raise RuntimeError("restore the backlog before resuming")
        positions = self.positions.read()
        records = control.admit(sequencing.filter_unread(transactions, positions))
        released = order_releases(self._gate.advance(records, batch, transactions))
        emitted = self.output.append(_nullify_restored_seq(released), batch)
        self.positions.replace(
            sequencing.advance_positions(positions, self._gate.decisions(batch)), batch
        )
        self._state.clear_work()
        return emitted

    def held(self) -> DataFrame:
        """Return the backlog carried over to the next run."""
        return _nullify_restored_seq(self._gate.backlog.read())


def take_over(
    spark: SparkSession,
    input: str,
    control: str,
    output: str,
    state: str,
    changelog: str,
    saved_positions: str,
    reader: str,
    flag_key: str = GATE_KEY,
    rule: MatchRule = contains,
) -> DataFrame:
    """Restore a stopped deployment's backlog and positions once, then gate the unread records."""
    takeover = Takeover(spark, output, state)
    positions_log = read_log(spark, saved_positions, schemas.SAVED_POSITIONS)
    store_changes = read_log(spark, changelog, schemas.STORE_CHANGES)
    takeover.restore(
        store_changes, sequencing.get_reader_positions(positions_log, reader)
    )
    gate_control = Control(read_control(spark, control), flag_key, rule)
    return takeover.resume(read_transactions(spark, input), gate_control)


def _nullify_restored_seq(records: DataFrame) -> DataFrame:
    return records.withColumn("seq", when(col("ts").isNotNull(), col("seq")))
