"""Retry records that were routed to a buffer log."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from sluice.functions.flags import exact_inactive
from sluice.functions.times import shift_timestamp
from sluice.operators.control import Control
from sluice.operators.records import drop_null_payloads


def retry_with_backoff(
    buffer: DataFrame,
    control: Control,
    initial_delay: timedelta = timedelta(seconds=30),
    max_attempts: int = 10,
) -> DataFrame:
    """Retry records with exponential backoff until the flag at retry time is exactly ``INACTIVE``.

    Adds ``attempts``, ``status`` (``replayed`` or ``buffered``) and ``out_ts``. Each record's
    attempts are aggregated map-side into one row before the shuffle that removes duplicates.
    """
    attempts = [
        struct(
            lit(attempt).alias("attempt"),
            shift_timestamp(col("ts"), initial_delay * (2**attempt - 1)).alias(
                "attempt_ts"
            ),
        )
        for attempt in range(1, max_attempts + 1)
    ]
    attempts_df = drop_null_payloads(buffer).select("*", inline(array(*attempts)))
    succeeded = ~col("closed")
    return (
        replace(control, rule=exact_inactive)
        .attach(attempts_df, at="attempt_ts")
        .groupBy(*buffer.columns)
        .agg(
            F.min(when(succeeded, col("attempt")).otherwise(max_attempts)).alias(
                "attempts"
            ),
            F.min(when(succeeded, col("attempt_ts"))).alias("out_ts"),
        )
        .withColumn(
            "status", when(col("out_ts").isNull(), "buffered").otherwise("replayed")
        )
    )
