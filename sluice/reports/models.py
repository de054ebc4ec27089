"""Simple statistical models for planning and review, fitted on aggregates of the log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    median,
    pmod,
    sequence,
    stddev_samp,
    timestamp_micros,
    try_divide,
    var_pop,
)

from sluice.functions.payloads import amount
from sluice.functions.times import HOUR, floor_div, micros, micros_between, period_index
from sluice.operators.control import Control
from sluice.plans.joins import salted_join
from sluice.plans.scratch import materialize
from sluice.reports.outages import held_in_outages

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# The training history starts on the first day with at least this fraction of typical daily traffic.
SPARSE_DAY_RATIO = 0.1


def backlog_growth(transactions: DataFrame, control: Control) -> DataFrame:
    """Fit a per-shard least-squares regression of held records on outage duration in seconds.

    Outages in which a shard held no records contribute zero to its sums, so they need no rows.
    """
    duration = micros_between(col("outage_start"), col("outage_end")) / 1e6
    completed_outages = control.outages().where(col("outage_end").isNotNull())
    n_outages, mean, variance, has_variance = completed_outages.agg(
        count("*"), avg(duration), var_pop(duration), F.min(duration) < F.max(duration)
    ).first()
    mean = lit(mean).cast("double")
    variance = lit(variance if has_variance else None).cast("double")
    sums = (
        held_in_outages(transactions, completed_outages)
        .groupBy("shard")
        .agg(count("*").alias("held"), F.sum(duration - mean).alias("covariation"))
    )
    shard_stats = (
        transactions.select("shard").distinct().join(sums, "shard", "left").fillna(0)
    )
    slope = try_divide("covariation", variance * n_outages)
    intercept = try_divide("held", lit(n_outages)) - slope * mean
    return shard_stats.select(
        "shard",
        lit(n_outages).cast("bigint").alias("outages"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * timedelta(hours=4).total_seconds()).alias("held_in_4h"),
    )


def amount_outliers(
    transactions: DataFrame,
    control: Control,
    min_history: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Find held records whose amount is far above their account's open-gate baseline.

    The ``score`` is the z-score of the log-transformed amount against that baseline.
    """
    records = (
        control.admit(transactions)
        .select(
            "shard", "seq", "account", amount(col("payload")).alias("amount"), "closed"
        )
        .where(col("account").isNotNull())
    )
    # Null for non-positive amounts, which excludes them from both the baseline and scoring.
    log_amount = F.log("amount")
    baselines = (
        records.where(~col("closed"))
        .distinct()
        .groupBy("account")
        .agg(
            avg(log_amount).alias("mean"),
            stddev_samp(log_amount).alias("deviation"),
            (
                (count(log_amount) >= min_history)
                & (F.min(log_amount) < F.max(log_amount))
            ).alias("is_known"),
        )
        .where("is_known")
    )
    z_score = try_divide(log_amount - col("mean"), "deviation")
    return (
        salted_join(
            records.where("closed"), baselines, ["account"], "inner", transactions
        )
        .select("shard", "seq", "account", "amount", z_score.alias("score"))
        .where(col("score") > threshold)
        .distinct()
    )


def traffic_forecast(log: DataFrame, cutoff: datetime, hours: int = 48) -> DataFrame:
    """Return hourly ``predicted`` and ``actual`` counts per shard from an hour-aligned ``cutoff``.

    A prediction is the shard's historical mean for that hour of day, scaled by a day-of-week
    factor computed across all shards. The factor is the median hourly ratio of actual to mean
    traffic, which is robust to bursts. It is shrunk towards 1 because a few weeks is a small sample.
    """
    cutoff_hour = period_index(lit(cutoff), HOUR)
    hour, actual = col("hour"), col("actual")
    day = floor_div(hour, HOURS_PER_DAY)
    hour_of_day = pmod(hour, lit(HOURS_PER_DAY))
    calendar_cols = {"of_day": hour_of_day, "weekday": pmod(day, lit(DAYS_PER_WEEK))}
    hourly_counts = materialize(
        log.groupBy(
            "shard", (period_index(col("ts"), HOUR) - cutoff_hour).alias("hour")
        ).agg(count_distinct("seq").alias("actual"))
    )
    training_counts = hourly_counts.where(hour < 0)
    total = F.sum(actual).alias("actual")

    first_day, n_days = _history_span(
        training_counts.groupBy(day.alias("day")).agg(total)
    )
    mean_count = (F.sum(actual) / n_days).alias("usual")
    hourly_means = training_counts.groupBy("shard", hour_of_day.alias("of_day")).agg(
        mean_count
    )

    n_weeks = count_distinct(day)
    traffic_ratio = coalesce(actual, lit(0)) / col("usual")
    scale = ((n_weeks * median(traffic_ratio) + 1) / (n_weeks + 1)).alias("scale")
    history = (
        log.sparkSession.range(first_day * HOURS_PER_DAY, 0)
        .toDF("hour")
        .withColumns(calendar_cols)
        .join(training_counts.groupBy("hour").agg(total), "hour", "left")
        .join(
            hourly_means.groupBy("of_day").agg(F.sum("usual").alias("usual")), "of_day"
        )
    )
    default_scale = history.agg(scale).first().scale or 1.0
    return (
        hourly_counts.select("shard")
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(hours - 1))))
        .withColumns(calendar_cols)
        .join(hourly_counts, ["shard", "hour"], "left")
        .join(hourly_means, ["shard", "of_day"], "left")
        .join(history.groupBy("weekday").agg(scale), "weekday", "left")
        .fillna({"actual": 0, "usual": 0.0, "scale": default_scale})
        .select(
            "shard",
            timestamp_micros((cutoff_hour + hour) * micros(HOUR)).alias("hour_start"),
            "actual",
            (col("usual") * col("scale")).alias("predicted"),
        )
    )


def _history_span(daily_counts: DataFrame) -> tuple[int, float]:
    """Return the first non-sparse day's offset from the cutoff and the history length in days.

    Earlier sparse days, such as those caused by clock errors, count as fractional days.
    """
    day, actual = col("day"), col("actual")
    sparse_threshold = SPARSE_DAY_RATIO * (
        daily_counts.agg(F.sum(F.pow(actual, 2)) / F.sum(actual)).first()[0] or 1
    )
    first_day = (
        daily_counts.where(actual >= sparse_threshold).agg(F.min(day)).first()[0] or -1
    )
    earlier_count = (
        daily_counts.where(day < first_day).agg(F.sum(actual)).first()[0] or 0
    )
    return first_day, earlier_count / sparse_threshold - first_day
