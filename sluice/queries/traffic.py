"""Reports on the input log and its readers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sluice.queries.inputs import Inputs
from sluice.reports import models, traffic

FORECAST_START = datetime(2025, 3, 15, tzinfo=UTC)


def shard_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report traffic skew across shards and the busiest account in each."""
    return traffic.shard_skew(Inputs(spark, sf_dir).read("txn_log"))


SHARD_SKEW_REPORT_SQL = """
WITH records AS (SELECT DISTINCT * FROM txn_log),
busiest AS (
    SELECT shard, account AS busiest_account, count(*) AS busiest_count
    FROM records WHERE account IS NOT NULL GROUP BY shard, account
    QUALIFY row_number() OVER (PARTITION BY shard ORDER BY count(*) DESC, account) = 1
)
SELECT shard, count(*) AS record_count, count(*) / (SELECT count(*) FROM records) AS load_share,
    count(DISTINCT account) AS accounts, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(busiest_account) AS busiest_account, coalesce(min(busiest_count), 0) AS busiest_count
FROM records LEFT JOIN busiest USING (shard) GROUP BY shard
"""


def split_account_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts that span multiple shards, for which a gate cannot guarantee ordering."""
    return traffic.find_split_accounts(Inputs(spark, sf_dir).read("txn_log"))


SPLIT_ACCOUNT_AUDIT_SQL = """
WITH loads AS (
    SELECT account, shard, count(DISTINCT seq) AS records, min(seq) AS first_seq
    FROM txn_log WHERE account IS NOT NULL GROUP BY ALL
),
homes AS (
    FROM loads QUALIFY row_number() OVER (PARTITION BY account ORDER BY records DESC, shard) = 1
)
SELECT account, l.shard, h.shard AS home_shard, h.records AS home_count, l.records AS stray_count,
    l.first_seq
FROM loads l JOIN homes h USING (account) WHERE l.shard <> h.shard
"""


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the distribution of record lateness to help choose a grace period."""
    return traffic.lateness_profile(Inputs(spark, sf_dir).read("txn_log"))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT shard, CASE WHEN late_us = 0 THEN 'on_time' WHEN late_us <= 30e6 THEN 'within_30s'
    WHEN late_us <= 3600e6 THEN 'within_1h' WHEN late_us <= 86400e6 THEN 'within_1d'
    ELSE 'beyond_1d' END AS band,
    count(*) AS record_count, max(late_us) // 1000 AS max_late_ms
FROM (
    SELECT shard, epoch_us(max(ts) OVER (PARTITION BY shard ORDER BY seq)) - epoch_us(ts) AS late_us
    FROM (SELECT DISTINCT * FROM txn_log)
)
GROUP BY ALL
"""


def reader_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report consumer lag per reader and shard."""
    inputs = Inputs(spark, sf_dir)
    return traffic.reader_lag(inputs.read("txn_log"), inputs.read("saved_positions"))


READER_LAG_SQL = """
WITH places AS (
    FROM (
        SELECT shard, unnest((SELECT list(DISTINCT reader) FROM saved_positions)) AS reader
        FROM (SELECT DISTINCT shard FROM txn_log)
    )
    LEFT JOIN (
        SELECT reader, shard, arg_max_null(next_seq, commit_id) AS next_seq
        FROM saved_positions GROUP BY ALL
    ) USING (reader, shard)
)
SELECT reader, p.shard, next_seq, count(seq) AS unread,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS unread_bytes, min(ts) AS oldest_unread_ts
FROM places p LEFT JOIN (SELECT DISTINCT * FROM txn_log) t
ON t.shard = p.shard AND t.seq >= coalesce(next_seq, t.seq)
GROUP BY ALL
"""


def traffic_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a two-day hourly traffic forecast per shard, alongside the actual counts."""
    return models.traffic_forecast(
        Inputs(spark, sf_dir).read("txn_log"), FORECAST_START, hours=48
    )
