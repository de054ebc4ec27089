"""Jobs that drain a stored buffer log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluice.functions.flags import INACTIVE
from sluice.jobs.logs import consume
from sluice.operators.buffer import retry_with_backoff
from sluice.operators.control import GATE_KEY, Control
from sluice.operators.records import stamp, drop_null_payloads
from sluice.operators.sequencing import filter_unread
from sluice.plans.scratch import materialize
from sluice.sources import schemas
from sluice.sources.logs import read_control, read_transactions
from sluice.sources.tables import Table


def replay_buffer(
    spark: SparkSession,
    input: str,
    control: str,
    output: str,
    state: str,
    flag_key: str = GATE_KEY,
) -> DataFrame:
    """Timestamp and forward unread buffered records if the current flag is exactly INACTIVE.

    Returns all buffered records, with ``replayed`` true if this or an earlier run forwarded them.
    """
    buffer = drop_null_payloads(read_transactions(spark, input))
    replayed_table = Table(spark, output, schemas.STAMPED)
    positions = Table(spark, state, schemas.POSITIONS)
    if Control(read_control(spark, control), flag_key).current_flag() == INACTIVE:
        consume(buffer, replayed_table, positions, stamp)
    unread = (
        filter_unread(buffer, positions.read())
        .withColumnRenamed("payload", "out_value")
        .distinct()
    )
    return (
        replayed_table.read()
        .withColumn("replayed", lit(True))
        .union(unread.select(*replayed_table.schema.names, lit(False)))
    )


def retry_buffer(
    spark: SparkSession, input: str, control: str, output: str, flag_key: str = GATE_KEY
) -> DataFrame:
    """Retry buffered records with exponential backoff, appending successes to ``replayed``.

    The rest stay in ``buffer`` and are retried on the next run. Returns the union of both tables.
    """
    schema = f"{schemas.TRANSACTIONS}, attempts int, status string, out_ts timestamp"
    replayed_table = Table(spark, f"{output}/replayed", schema)
    buffer_table = Table(spark, f"{output}/buffer", schema)
    key_cols = ["shard", "seq"]
    pending = read_transactions(spark, input).join(
        replayed_table.read(), key_cols, "left_anti"
    )
    results = materialize(
        retry_with_backoff(pending, Control(read_control(spark, control), flag_key))
    )
    replayed_table.append(results.where(col("status") == "replayed"))
    return replayed_table.read().union(
        buffer_table.replace(results.where(col("status") == "buffered"))
    )
