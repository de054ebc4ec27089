"""Redistribute a log across a different number of shards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from sluice.functions.wire import shard_for_key
from sluice.plans.joins import broadcast_if_small
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import position, running_sum
from sluice.plans.scratch import materialize


def reshard(log: DataFrame, num_shards: int) -> DataFrame:
    """Assign ``new_shard`` by account and a gapless ``new_seq`` preserving each old shard's order.

    Records with a null account have no ordering requirement, so they are spread across all shards.
    """
    shard_key = coalesce("account", col("seq").cast("string"))
    assigned = log.withColumn("new_shard", shard_for_key(shard_key, num_shards))
    numbered = (
        order_within_groups(assigned, ["new_shard"], ["shard", "seq"])
        .distinct()
        .scan(new_seq=position())
    )
    return numbered.rows.withColumn("new_seq", col("new_seq") - 1)


def plan_rebalance(log: DataFrame, num_shards: int) -> DataFrame:
    """Assign accounts to shards by record count and report each resulting ``shard_load``.

    Hot accounts, with at least the mean shard load, each get a dedicated shard. The rest are sorted
    by descending count and range-partitioned by cumulative load across the remaining shards, so
    no shard exceeds the mean by more than its smallest account.
    """
    record_count = col("record_count")
    accounts = materialize(
        log.where(col("account").isNotNull())
        .groupBy("account")
        .agg(count_distinct("shard", "seq").alias("record_count"))
        .withColumn("busiest_first", -record_count)
    )
    total_load = accounts.agg(F.sum(record_count)).first()[0] or 0
    is_hot = record_count * num_shards >= total_load
    num_hot, shared_load = accounts.agg(
        count_if(is_hot), F.sum(when(~is_hot, record_count))
    ).first()

    ranked = order_within_groups(accounts, [], ["busiest_first", "account"]).scan(
        rank=position(), load_through=running_sum(when(~is_hot, record_count))
    )
    load_before = col("load_through") - record_count
    bucket = call_function(
        "div", load_before * (num_shards - num_hot), lit(shared_load or 1)
    )
    new_shard = when(is_hot, col("rank") - 1).otherwise(num_hot + bucket)
    plan = ranked.rows.select("account", record_count, new_shard.alias("new_shard"))
    shard_loads = plan.groupBy("new_shard").agg(F.sum(record_count).alias("shard_load"))
    return plan.join(broadcast_if_small(shard_loads), "new_shard").select(
        *plan.columns, "shard_load"
    )
