"""Jobs that consume a log from a saved position, append to it, or rewrite it."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, expr, lit, when

from sluice.operators import delivery, records, sequencing, sharding
from sluice.operators.control import GATE_KEY
from sluice.operators.gate import order_by_arrival
from sluice.operators.resends import find_resends, mark_settled
from sluice.plans.ordered import order_within_groups, drop_duplicate_rows
from sluice.sources import schemas
from sluice.sources.broker import Topics
from sluice.sources.files import Folder
from sluice.sources.logs import read_control, read_log, read_transactions
from sluice.sources.tables import StagedWrite, Table, save, save_partitions


def consume(
    log: DataFrame,
    output: Table,
    positions: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to the unread records, append the result and advance the positions.

    Positions are derived from the stored output, so if a run fails between the two writes, the
    next run completes it, even if the log has grown in the meantime.
    """
    batch = positions.next_batch()
    start_positions = positions.read()
    written = output.append(
        transform(sequencing.filter_unread(log, start_positions).distinct()), batch
    )
    positions.replace(sequencing.advance_positions(start_positions, written), batch)
    return written


def read_on(
    spark: SparkSession,
    input: str,
    saved_positions: str,
    reader: str,
    output: str,
    state: str,
) -> DataFrame:
    """Copy a reader's unread records, starting from its saved positions on the first run."""
    positions = Table(spark, state, schemas.POSITIONS)
    if not positions.batches():
        positions_log = read_log(spark, saved_positions, schemas.SAVED_POSITIONS)
        positions.replace(sequencing.get_reader_positions(positions_log, reader))
    output_table = Table(
        spark, output, f"{schemas.TRANSACTIONS}, from_earliest boolean"
    )
    return consume(read_transactions(spark, input), output_table, positions)


def publish_payments(
    spark: SparkSession,
    input: str,
    output: str,
    shards: int = 6,
    topics: Topics = Topics(),
) -> DataFrame:
    """Append unpublished payments to ``log`` as wire records for the input topic.

    Payments with a null amount are written to ``set_aside``.
    """
    payments = read_log(spark, input, schemas.PAYMENTS)
    log = Table(
        spark, f"{output}/log", f"{schemas.WIRE_RECORDS}, payment_id bigint", ["shard"]
    )
    rejected_table = Table(spark, f"{output}/set_aside", schemas.PAYMENTS)

    def exclude_existing(table: Table, df: DataFrame) -> DataFrame:
        return df.join(table.read().select("payment_id"), "payment_id", "left_anti")

    rejected_table.append(
        exclude_existing(rejected_table, payments.where(col("amount").isNull()))
    )
    transactions = records.payments_as_transactions(payments, shards)
    ordered = order_within_groups(
        exclude_existing(log, transactions), ["shard"], ["payment_id"], transactions
    )
    sequenced = sequencing.assign_next_seq(
        ordered, sequencing.end_positions(log.read())
    )
    return log.append(records.encode(sequenced).withColumn("topic", lit(topics.input)))


def publish_flag(
    spark: SparkSession,
    control: str,
    flag: str | None = None,
    flag_key: str = GATE_KEY,
    ts: datetime | None = None,
) -> DataFrame:
    """Append a control log update: ACTIVE closes the gate, INACTIVE opens it.

    Omitting the value deletes the flag.
    """
    log = Table(spark, control, schemas.CONTROL)
    existing = (
        read_control(spark, control) if Folder(spark, control).exists() else log.read()
    )
    update = existing.agg(coalesce(F.max("seq") + 1, lit(0)).alias("seq")).withColumns(
        {
            "ts": current_timestamp() if ts is None else lit(ts),
            "flag_key": lit(flag_key),
            "flag": lit(flag).cast("string"),
        }
    )
    return log.append(update)


def append_to_log(
    spark: SparkSession, input: str, existing: str, output: str
) -> DataFrame:
    """Append new input records to ``output``, continuing the sequence numbers of ``existing``."""
    transactions = read_transactions(spark, input)
    output_table = Table(
        spark, output, f"{schemas.ENCODED}, source_seq bigint", ["shard"]
    )
    appended = output_table.read()
    full_log = read_transactions(spark, existing).unionByName(
        appended, allowMissingColumns=True
    )
    unread = sequencing.filter_unread(
        transactions, sequencing.end_positions(appended, "source_seq")
    )
    ordered = order_by_arrival(
        unread.withColumn("source_seq", col("seq")), transactions
    )
    sequenced = sequencing.assign_next_seq(ordered, sequencing.end_positions(full_log))
    return output_table.append(records.encode(sequenced))


def redrive(spark: SparkSession, input: str, deliveries: str, output: str) -> DataFrame:
    """Append undelivered transactions to a resend log, skipping those already resent."""
    resends = Table(spark, output, f"{schemas.TRANSACTIONS}, resend_pos bigint")
    transactions = read_transactions(spark, input)
    delivered = read_transactions(spark, deliveries)
    return resends.append(
        delivery.find_lost_transactions(transactions, delivered, resends.read())
    )


def suppress_resends(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write the log without producer resends to ``cleaned``; write and return ``resends``.

    Most records have no nearby duplicate and are shuffled and written only once.
    """
    marked = mark_settled(read_transactions(spark, input))
    partition = when(col("is_settled"), "cleaned").otherwise("unsettled")
    with StagedWrite(
        marked.withColumn("part", partition).drop("is_settled"), output
    ) as staged:
        candidates = staged.read().where("part = 'unsettled'").drop("part")
        resends = save(find_resends(candidates), f"{output}/resends")
        key_cols = ["seq", "shard"]
        staged.add(
            "cleaned",
            candidates.dropDuplicates(key_cols).join(resends, key_cols, "left_anti"),
        )
        save_partitions(staged, output, "cleaned")
    return resends


def split_log(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Partition a log into ``side=output`` and, for records without a value, ``side=buffer``."""
    routed = records.split_by_value(read_transactions(spark, input)).drop("payload")
    return save(routed, output, partition_by=["side"])


def branch_log(
    spark: SparkSession, input: str, output: str, conditions: Sequence[Column | str]
) -> DataFrame:
    """Write each record to the ``branch`` partition of the first condition it matches."""
    predicates = [expr(cond) if isinstance(cond, str) else cond for cond in conditions]
    branched = records.branch(read_transactions(spark, input), predicates)
    return save(branched, output, partition_by=["branch"])


def validate_log(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Split a log into ``clean`` and ``quarantine`` tables, with each row's validation result."""
    validated = records.validate(drop_duplicate_rows(read_transactions(spark, input)))
    partition = when(col("verdict") == "ok", "clean").otherwise("quarantine")
    with StagedWrite(validated.withColumn("part", partition), output) as staged:
        return save_partitions(staged, output, "clean", "quarantine")


def reshard_log(
    spark: SparkSession, input: str, output: str, shards: int = 48
) -> DataFrame:
    """Rewrite a log with a new shard count, partitioned by ``new_shard``."""
    resharded = sharding.reshard(read_transactions(spark, input), shards)
    return save(resharded, output, partition_by=["new_shard"])
