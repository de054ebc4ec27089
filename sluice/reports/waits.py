"""Wait-time reports for replayed transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    inline,
    lit,
    percentile_approx,
    when,
)

from sluice.functions.times import millis_between, utc_date
from sluice.operators.control import Control
from sluice.operators.gate import LEVEL, assign_releases, status
from sluice.plans.joins import broadcast_if_small
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import running_sum
from sluice.plans.scratch import materialize


def wait_times(transactions: DataFrame, control: Control) -> DataFrame:
    """Return replayed records with ``wait_ms``, clamped to 0 if the trigger's ``ts`` is earlier."""
    wait_ms = greatest(millis_between(col("ts"), col("release_ts")), lit(0))
    assigned_df = assign_releases(control.admit(transactions), LEVEL, transactions)
    return assigned_df.where(status() == "replayed").withColumn("wait_ms", wait_ms)


def daily_percentiles(
    transactions: DataFrame, control: Control, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank wait-time percentiles per UTC day.

    Uses a cumulative histogram because ``percentile`` would buffer an entire day in one task.
    """
    day = utc_date(col("ts")).alias("held_date")
    count = col("count")
    histogram = materialize(
        wait_times(transactions, control).groupBy(day, "wait_ms").count()
    )
    totals = histogram.groupBy("held_date").agg(F.sum(count).alias("replayed"))
    ranked = order_within_groups(histogram, ["held_date"], ["wait_ms"]).scan(
        rank=running_sum(count)
    )
    cumulative_df = ranked.rows.join(broadcast_if_small(totals), "held_date")
    rank, total = col("rank"), col("replayed")
    percentile_cols = [
        F.min(when(rank * 100 >= total * percent, col("wait_ms"))).alias(
            f"p{percent}_ms"
        )
        for percent in percentiles
    ]
    by_day = cumulative_df.groupBy("held_date", "replayed")
    return by_day.agg(*percentile_cols, F.max("wait_ms").alias("max_ms"))


def shard_quantiles(
    transactions: DataFrame, control: Control, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate wait-time percentiles per shard with a mergeable sketch (rank error <= 0.01%)."""
    quantiles = [percent / 100 for percent in percentiles]
    summary_df = (
        wait_times(transactions, control)
        .groupBy("shard")
        .agg(
            lit(list(percentiles)).alias("pct"),
            F.count("*").alias("replayed"),
            percentile_approx("wait_ms", quantiles, accuracy=10_000).alias("wait_ms"),
        )
    )
    exploded_df = summary_df.select(
        "shard", "replayed", inline(arrays_zip("pct", "wait_ms"))
    )
    return exploded_df.select(*summary_df.columns)
