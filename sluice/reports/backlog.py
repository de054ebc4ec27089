"""Reports on backlog growth, releases and pending records under the level policy."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from sluice.functions.payloads import amount, byte_size, total_amount
from sluice.functions.times import HOUR, period_start
from sluice.operators.control import Control
from sluice.operators.gate import (
    LEVEL,
    order_by_arrival,
    assign_releases,
    status,
    get_pending_records,
)
from sluice.operators.sequencing import with_load_number
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import position, previous, running_max
from sluice.plans.scratch import materialize


def falling_edges(transactions: DataFrame, control: Control) -> DataFrame:
    """Return the records at each shard's closed-to-open transitions, with the prior run length."""
    closed = col("closed")
    return (
        assign_releases(control.admit(transactions), LEVEL, transactions)
        .where(col("release_seq").isNotNull() & ~col("is_alone"))
        .groupBy(
            col("release_seq").alias("seq"), "shard", col("release_ts").alias("ts")
        )
        .agg(
            F.max(when(~closed, col("account"))).alias("account"),
            F.max(when(closed, col("seq"))).alias("previous_seq"),
            count_if(closed).alias("closed_run"),
        )
        .select("shard", "seq", "ts", "account", "previous_seq", "closed_run")
    )


def backlog_depths(transactions: DataFrame, control: Control) -> DataFrame:
    """Return the account and shard backlog depth at each held record, including that record."""
    backlog_keys = ["shard", "release_seq"]
    with_releases = assign_releases(control.admit(transactions), LEVEL, transactions)
    held = materialize(
        with_releases.where("closed").select(*backlog_keys, "seq", "account")
    )
    with_shard_depth = (
        order_within_groups(held, backlog_keys, ["seq"])
        .scan(shard_depth=position())
        .rows
    )
    with_depths = order_within_groups(
        with_shard_depth, [*backlog_keys, "account"], ["seq"], held
    ).scan(account_depth=position())
    return with_depths.rows.select(
        "shard", "seq", "account", "account_depth", "shard_depth"
    )


def hourly_timeline(transactions: DataFrame, control: Control) -> DataFrame:
    """Report each shard's traffic and backlog per hour of stream time (its running max ``ts``).

    Records are pre-aggregated by hour and backlog, so the running total has one row per hour.
    """
    closed, passed, held, backlog_size = map(col, ["closed", "passed", "held", "size"])
    scanned = order_by_arrival(control.admit(transactions), transactions).scan(
        clock=running_max(col("ts")),
        release_seq=LEVEL.from_trigger(col("seq")),
        was_closed=previous(closed, default=lit(False)),
    )
    affects_backlog = closed | col("was_closed")
    segment_counts = scanned.rows.groupBy(
        "shard",
        period_start(col("clock"), HOUR).alias("hour_start"),
        affects_backlog.alias("meets_backlog"),
        when(affects_backlog, col("release_seq")).alias("release_seq"),
    ).agg(
        count_if(~closed).alias("passed"),
        count_if(closed).alias("held"),
        F.max("seq").alias("last_seq"),
    )
    backlog_window = Window.partitionBy(
        "shard", "meets_backlog", "release_seq"
    ).orderBy("hour_start")
    return (
        segment_counts.withColumn("size", F.sum(held).over(backlog_window))
        .groupBy("shard", "hour_start")
        .agg(
            F.sum(passed).alias("passed"),
            F.sum(held).alias("held"),
            F.sum(when(passed > 0, backlog_size).otherwise(0)).alias("released"),
            F.max(when(held > 0, backlog_size).otherwise(0)).alias("peak_backlog"),
            max_by(when(passed > 0, 0).otherwise(backlog_size), "last_seq").alias(
                "end_backlog"
            ),
        )
    )


def release_bursts(transactions: DataFrame, control: Control) -> DataFrame:
    """Summarize each backlog release: record count, accounts, bytes and oldest timestamp."""
    records = control.admit(transactions).withColumn("bytes", byte_size(col("payload")))
    return (
        assign_releases(records, LEVEL, transactions)
        .where(status() == "replayed")
        .groupBy("shard", "release_seq", "release_ts")
        .agg(
            count("*").alias("released"),
            count_distinct("account").alias("accounts"),
            F.sum("bytes").alias("payload_bytes"),
            F.min("ts").alias("oldest_ts"),
        )
    )


def pending_lists(transactions: DataFrame, control: Control) -> DataFrame:
    """Collect pending payloads into one array per shard and account, in arrival order.

    Each array must fit in one row. ``get_pending_records`` returns the same records without
    that limit.
    """
    sorted_records = sort_array(collect_list(struct("seq", "payload")))
    return (
        get_pending_records(control.admit(transactions))
        .groupBy("shard", "account")
        .agg(
            sorted_records["payload"].alias("payloads"),
            count("*").alias("depth"),
            F.min("seq").alias("first_seq"),
        )
    )


def exposure(transactions: DataFrame, control: Control, moment: datetime) -> DataFrame:
    """Return each account's pending record count and amount when the log reached ``moment``."""
    before_cutoff = with_load_number(control.admit(transactions), [moment]).where(
        col("load") == 1
    )
    return (
        get_pending_records(before_cutoff)
        .groupBy("account")
        .agg(
            count("*").alias("pending"),
            F.min("ts").alias("oldest_ts"),
            total_amount(amount(col("payload"))).alias("pending_amount"),
        )
    )


def stranded_backlogs(transactions: DataFrame, control: Control) -> DataFrame:
    """Summarize each shard's backlog, marked ``stranded`` if pending after the gate reopened."""
    records = control.admit(transactions)
    backlogs = (
        get_pending_records(records)
        .groupBy("shard")
        .agg(
            count("*").alias("pending"),
            count_distinct("account").alias("accounts"),
            F.min("ts").alias("oldest_ts"),
        )
    )
    last_traffic = records.groupBy("shard").agg(F.max("ts").alias("last_ts"))
    return (
        backlogs.join(last_traffic, "shard", "right")
        .fillna(0, ["pending", "accounts"])
        .withColumn("stranded", (col("pending") > 0) & lit(not control.ends_closed()))
    )
