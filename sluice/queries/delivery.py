"""Queries that reconcile a relay's output with its input."""

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.logs import redrive
from sluice.operators import delivery
from sluice.plans.scratch import create_scratch_folder
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import Inputs

_SAME_CONTENT = "t.shard = d.shard AND t.account IS NOT DISTINCT FROM d.account AND t.payload = d.payload"

_RECEIPTS = f"""{sql.INPUT_RECORDS}, {sql.DELIVERED},
receipts AS (
    SELECT shard, account, payload, count(*) AS times, min(seq) AS sink_seq, min(ts) AS sink_ts
    FROM delivered GROUP BY ALL
)"""

_TRACED = f"""{_RECEIPTS},
traced AS (
    SELECT t.*, sink_seq, epoch_us(sink_ts) // 1000 - epoch_us(ts) // 1000 AS latency
    FROM (FROM taken QUALIFY count(*) OVER (PARTITION BY shard, account, payload) = 1) t
    LEFT JOIN receipts d ON {_SAME_CONTENT}
)"""


def _read_input_and_sink_logs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, sf_dir)
    return inputs.read("txn_log"), inputs.read("sink_log")


def delivery_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payloads that are missing, duplicated or unexpected in the sink."""
    return delivery.reconcile(*_read_input_and_sink_logs(spark, sf_dir))


DELIVERY_RECONCILIATION_SQL = f"""
WITH {_RECEIPTS},
counts AS (
    SELECT coalesce(t.shard, d.shard) AS shard, coalesce(t.account, d.account) AS account,
        coalesce(t.payload, d.payload) AS payload, coalesce(t.times, 0) AS sent,
        coalesce(d.times, 0) AS delivered
    FROM (SELECT shard, account, payload, count(*) AS times FROM taken GROUP BY ALL) t
    FULL JOIN receipts d ON {_SAME_CONTENT}
)
SELECT *, CASE WHEN delivered < sent THEN 'missing' WHEN sent = 0 THEN 'unexpected'
    ELSE 'duplicated' END AS verdict
FROM counts WHERE sent <> delivered
"""


def delivery_order_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions delivered after a later transaction of the same account."""
    return delivery.find_out_of_order_deliveries(
        *_read_input_and_sink_logs(spark, sf_dir)
    )


DELIVERY_ORDER_VIOLATIONS_SQL = f"""
WITH {_TRACED}
SELECT shard, seq, account, sink_seq,
    arg_min(seq, sink_seq) OVER (PARTITION BY shard, account ORDER BY seq DESC) AS overtaken_by
FROM traced WHERE account IS NOT NULL AND sink_seq IS NOT NULL
QUALIFY overtaken_by <> seq
"""


def delivery_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute input-to-delivery latency per shard and hour."""
    return delivery.hourly_latency(*_read_input_and_sink_logs(spark, sf_dir))


DELIVERY_LATENCY_SQL = f"""
WITH {_TRACED}
SELECT shard, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS sent,
    count(latency) AS delivered, count(*) FILTER (latency > 1000) AS slow,
    avg(latency) AS mean_ms, max(latency) AS max_ms
FROM traced GROUP BY ALL
"""


def redrive_lost_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append records that never reached the sink to a resend log and return them."""
    inputs = Inputs(spark, sf_dir)
    return redrive(
        spark,
        inputs.path("txn_log"),
        inputs.path("sink_log"),
        create_scratch_folder(spark),
    )


REDRIVE_LOST_RECORDS_SQL = f"""
WITH {_RECEIPTS}
SELECT t.shard, seq, ts, t.account, t.payload,
    row_number() OVER (PARTITION BY t.shard ORDER BY seq) AS resend_pos
FROM (
    SELECT *, row_number() OVER (PARTITION BY shard, account, payload ORDER BY seq) AS n FROM taken
) t LEFT JOIN receipts d ON {_SAME_CONTENT}
WHERE n > coalesce(times, 0)
"""


def approx_undelivered_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that definitely never reached the sink, using only fingerprints."""
    return delivery.find_undelivered_by_fingerprint(
        *_read_input_and_sink_logs(spark, sf_dir)
    )
