"""Reports that profile an input log: shard skew, split accounts, lateness and consumer lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    lit,
    struct,
    when,
)

from sluice.functions.payloads import byte_size
from sluice.functions.times import DAY, HOUR, micros, micros_between, millis_between
from sluice.operators.gate import order_by_arrival
from sluice.operators.sequencing import current_positions
from sluice.plans.joins import broadcast_if_small
from sluice.plans.scans import running_max

LATENESS_BANDS = {
    "on_time": timedelta(0),
    "within_30s": timedelta(seconds=30),
    "within_1h": HOUR,
    "within_1d": DAY,
}


def _account_loads(log: DataFrame) -> DataFrame:
    record_sizes = log.select(
        "shard", "seq", "account", byte_size(col("payload")).alias("bytes")
    )
    return (
        record_sizes.dropDuplicates(["shard", "seq", "account"])
        .groupBy("shard", "account")
        .agg(
            count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.min("seq").alias("first_seq"),
        )
    )


def shard_skew(log: DataFrame) -> DataFrame:
    """Report each shard's record count, load share, account count, bytes and busiest account."""
    sort_key = struct((-col("records")).alias("fewer"), "account")
    shard_stats = (
        _account_loads(log)
        .groupBy("shard")
        .agg(
            F.sum("records").alias("record_count"),
            count("account").alias("accounts"),
            F.sum("bytes").alias("payload_bytes"),
            F.min(when(col("account").isNotNull(), sort_key)).alias("busiest"),
        )
    )
    global_window = Window.partitionBy()
    return shard_stats.select(
        "shard",
        "record_count",
        (col("record_count") / F.sum("record_count").over(global_window)).alias(
            "load_share"
        ),
        "accounts",
        "payload_bytes",
        col("busiest.account").alias("busiest_account"),
        coalesce(-col("busiest.fewer"), lit(0)).alias("busiest_count"),
    )


def find_split_accounts(log: DataFrame) -> DataFrame:
    """For multi-shard accounts, count the records outside the shard that has the most of them."""
    account_window = Window.partitionBy("account").orderBy(desc("records"), "shard")
    return (
        _account_loads(log.where(col("account").isNotNull()))
        .select(
            "account",
            "shard",
            first("shard").over(account_window).alias("home_shard"),
            first("records").over(account_window).alias("home_count"),
            col("records").alias("stray_count"),
            "first_seq",
        )
        .where(col("shard") != col("home_shard"))
    )


def lateness_profile(log: DataFrame) -> DataFrame:
    """Bucket records by lateness relative to their shard's stream time (its running max ``ts``)."""
    ts, stream_time = col("ts"), col("clock")
    band_cases = [
        when(micros_between(ts, stream_time) <= micros(limit), name)
        for name, limit in LATENESS_BANDS.items()
    ]
    return (
        order_by_arrival(log, log)
        .scan(clock=running_max(ts))
        .rows.groupBy("shard", coalesce(*band_cases, lit("beyond_1d")).alias("band"))
        .agg(
            count("*").alias("record_count"),
            F.max(millis_between(ts, stream_time)).alias("max_late_ms"),
        )
    )


def reader_lag(log: DataFrame, saved_positions: DataFrame) -> DataFrame:
    """Compute consumer lag for every reader and shard.

    The log is aggregated once into segments between committed offsets, regardless of the number
    of readers. A reader's lag is the sum of the segments at or after its offset.
    """
    positions = current_positions(saved_positions)
    shard_offsets = positions.groupBy("shard").agg(
        collect_set("next_seq").alias("marks")
    )
    segment_start = array_max(F.filter("marks", lambda offset: offset <= col("seq")))
    segment_totals = (
        log.select("shard", "seq", "ts", byte_size(col("payload")).alias("bytes"))
        .distinct()
        .join(broadcast_if_small(shard_offsets), "shard", "left")
        .groupBy("shard", segment_start.alias("stretch"))
        .agg(
            count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.min("ts").alias("ts"),
        )
    )
    readers = positions.agg(collect_set("reader")).scalar()
    is_unread = col("next_seq").isNull() | (col("stretch") >= col("next_seq"))
    return (
        segment_totals.withColumn("readers", readers)
        .withColumn("reader", explode("readers"))
        .join(positions, ["reader", "shard"], "left")
        .groupBy("reader", "shard", "next_seq")
        .agg(
            F.sum(when(is_unread, col("records")).otherwise(0)).alias("unread"),
            F.sum(when(is_unread, col("bytes")).otherwise(0)).alias("unread_bytes"),
            F.min(when(is_unread, col("ts"))).alias("oldest_unread_ts"),
        )
    )
