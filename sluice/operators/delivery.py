"""Reconcile an input log against its delivery log.

The two logs are linked only by shard, account and payload (the content key). They are unioned
and aggregated instead of joined, which avoids a many-to-many row explosion on repeated payloads.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from sluice.functions.times import HOUR, period_start
from sluice.operators.records import drop_null_payloads
from sluice.plans.joins import salted_join
from sluice.plans.ordered import Ordered, order_within_groups
from sluice.plans.scans import following, position, running_min, running_sum
from sluice.plans.scratch import materialize

CONTENT_COLUMNS = ["shard", "account", "payload"]


def reconcile(transactions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return content keys whose sent and delivered counts differ, classified by ``verdict``."""
    sent = col("sent")
    delivered = col("delivered")
    mismatch_type = (
        when(delivered < sent, "missing")
        .when(sent == 0, "unexpected")
        .otherwise("duplicated")
    )
    return (
        drop_null_payloads(_union_logs(transactions, deliveries))
        .select(*CONTENT_COLUMNS, "log", "seq")
        .distinct()
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            count_if(col("log") == 0).alias("sent"),
            count_if(col("log") == 1).alias("delivered"),
        )
        .where(sent != delivered)
        .withColumn("verdict", mismatch_type)
    )


def match_first_deliveries(transactions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return transactions with unique content, adding their first ``sink_seq`` and ``sink_ts``."""
    sink_records = deliveries.withColumnsRenamed({"seq": "sink_seq", "ts": "sink_ts"})
    min_aggs = [
        F.min(name).alias(name) for name in ("seq", "ts", "sink_seq", "sink_ts")
    ]
    return (
        drop_null_payloads(
            transactions.unionByName(sink_records, allowMissingColumns=True)
        )
        .groupBy(*CONTENT_COLUMNS)
        .agg(*min_aggs, F.max("seq").alias("last_seq"))
        .where(col("seq") == col("last_seq"))
        .drop("payload", "last_seq")
    )


def hourly_latency(
    transactions: DataFrame,
    deliveries: DataFrame,
    slow_threshold: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Aggregate latency and sent, delivered and slow counts by shard and send hour."""
    latency_ms = unix_millis("sink_ts") - unix_millis("ts")
    return (
        match_first_deliveries(transactions, deliveries)
        .groupBy("shard", period_start(col("ts"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("sent"),
            count(latency_ms).alias("delivered"),
            count_if(latency_ms > slow_threshold // timedelta(milliseconds=1)).alias(
                "slow"
            ),
            avg(latency_ms).alias("mean_ms"),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def find_out_of_order_deliveries(
    transactions: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return transactions delivered after a later transaction from the same account.

    ``overtaken_by`` is the ``seq`` of the later transaction that was delivered first.
    """
    descending_key = {"newest_first": bitwise_not("seq")}
    delivered = (
        match_first_deliveries(transactions, deliveries)
        .where(col("account").isNotNull() & col("sink_seq").isNotNull())
        .withColumns(descending_key)
    )
    source = transactions.withColumns(descending_key)
    return (
        order_within_groups(delivered, ["shard", "account"], ["newest_first"], source)
        .scan(first_out=running_min(struct("sink_seq", "seq")))
        .rows.where(col("first_out.seq") != col("seq"))
        .select(
            "shard",
            "seq",
            "account",
            "sink_seq",
            col("first_out.seq").alias("overtaken_by"),
        )
    )


def find_lost_transactions(
    transactions: DataFrame, *delivery_logs: DataFrame
) -> DataFrame:
    """Return the exact set of undelivered transactions, numbered per shard by ``resend_pos``.

    Deliveries are matched to transactions with the same content key, oldest first.
    """
    is_sent = col("log") == len(delivery_logs)
    unmatched = (
        _group_by_content(_union_logs(*delivery_logs, transactions), ["log", "seq"])
        .scan(shortfall=running_sum(when(is_sent, 1).otherwise(-1)))
        .rows.where(col("shortfall") > 0)
        .select(*transactions.columns)
    )
    return (
        order_within_groups(materialize(unmatched), ["shard"], ["seq"])
        .scan(resend_pos=position())
        .rows
    )


def with_next_delivery(combined_logs: DataFrame, is_delivery_col: str) -> DataFrame:
    """Return transactions with ``delivered_ts``, the first matching delivery at or after ``ts``."""
    return (
        _group_by_content(combined_logs, ["ts", is_delivery_col, "seq"])
        .scan(delivered_ts=following(when(col(is_delivery_col), col("ts"))))
        .rows.where(~col(is_delivery_col))
        .drop(is_delivery_col)
    )


def find_undelivered_by_fingerprint(
    transactions: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Find transactions whose content was never delivered, without shuffling payloads.

    Content is compared by a 64-bit hash. Collisions can cause false negatives (missed losses) but
    never false positives.
    """
    fingerprint = xxhash64(*CONTENT_COLUMNS).alias("fingerprint")
    sent = drop_null_payloads(transactions).select(
        "shard", "seq", "ts", "account", fingerprint
    )
    delivered = drop_null_payloads(deliveries).select(fingerprint).distinct()
    undelivered = salted_join(
        sent, delivered, ["fingerprint"], "anti", transactions.select(fingerprint)
    )
    return undelivered.drop("fingerprint").distinct()


def _union_logs(*logs: DataFrame) -> DataFrame:
    """Union the logs, tagging each row with the index of its input in ``log``."""
    tagged_logs = [
        log.select(*CONTENT_COLUMNS, "seq", "ts", lit(index).alias("log"))
        for index, log in enumerate(logs)
    ]
    return reduce(DataFrame.unionByName, tagged_logs)


def _group_by_content(df: DataFrame, order_by: list[str]) -> Ordered:
    return order_within_groups(
        drop_null_payloads(df), CONTENT_COLUMNS, order_by, df
    ).distinct()
