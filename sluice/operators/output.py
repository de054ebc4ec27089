"""Global ordering and rate limiting of the gate's output."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when

from sluice.functions.times import micros
from sluice.operators.gate import LEVEL, assign_releases
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import position, running_max, upcoming
from sluice.plans.scratch import materialize


def drain_globally(records: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Apply the level policy to all shards as one stream ordered by ``ts``, ``shard`` and ``seq``.

    Returns the released records with ``release_shard``, ``release_seq`` and ``out_pos``, their
    global output position.
    """
    global_order = ["ts", "shard", "seq"]
    is_open = ~col("closed")
    trigger_scans = {
        f"release_{name}": upcoming(when(is_open, col(name))) for name in global_order
    }
    released = (
        order_within_groups(records, [], global_order, source)
        .distinct()
        .scan(**trigger_scans)
        .rows.where(col("release_seq").isNotNull())
        .select(*trigger_scans, is_open.alias("is_trigger"), "account", *global_order)
    )
    return (
        order_within_groups(materialize(released), [], released.columns)
        .scan(out_pos=position())
        .rows
    )


def rate_limit_output(
    records: DataFrame, min_gap: timedelta, source: DataFrame | None = None
) -> DataFrame:
    """Schedule the level policy's output so sends within a shard are at least ``min_gap`` apart.

    ``send[n] = max(ready[n], send[n - 1] + gap)`` unrolls to ``n * gap`` plus the running maximum
    of ``ready[k] - k * gap``, so no single task has to process an entire shard.
    """
    emit_order = ["release_seq", "is_trigger", "account", "seq"]
    released = (
        assign_releases(records, LEVEL, source)
        .where(col("release_seq").isNotNull())
        .select("shard", *emit_order, col("release_ts").alias("ready_ts"))
    )
    offset_us = col("out_pos") * micros(min_gap)
    queue = (
        order_within_groups(materialize(released), ["shard"], emit_order)
        .scan(out_pos=position())
        .scan(origin=running_max(unix_micros("ready_ts") - offset_us))
    )
    send_ts = timestamp_micros(col("origin") + offset_us)
    return queue.rows.select(
        "shard", "seq", "out_pos", "ready_ts", send_ts.alias("send_ts")
    )
