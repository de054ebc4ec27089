"""Reports on outages, backlogs and hold times."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.flags import exact_active
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import FIRST_CUTOFF, Inputs
from sluice.reports import backlog, comparisons, models, outages, waits


def outage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize held transactions and amounts for each period in which the gate was closed."""
    return outages.outage_report(*Inputs(spark, sf_dir).traffic())


OUTAGE_REPORT_SQL = f"""
WITH {sql.OUTAGES}
SELECT outage_start, o.outage_end, count(seq) AS held, count(DISTINCT account) AS accounts,
    count(DISTINCT shard) AS shards, coalesce(sum({sql.AMOUNT}), 0) AS held_amount
FROM outages o LEFT JOIN placed USING (outage_start) GROUP BY ALL
"""


def top_held_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten accounts with the most held transactions in each outage."""
    return outages.top_held_accounts(*Inputs(spark, sf_dir).traffic(), places=10)


TOP_HELD_ACCOUNTS_SQL = f"""
WITH {sql.OUTAGES}
SELECT outage_start,
    (row_number() OVER (PARTITION BY outage_start ORDER BY count(*) DESC, account))::INT AS place,
    account, count(*) AS held
FROM placed WHERE outage_start IS NOT NULL AND account IS NOT NULL
GROUP BY outage_start, account QUALIFY place <= 10
"""


def approx_held_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of held accounts per day and over the trailing week."""
    return outages.affected_accounts(*Inputs(spark, sf_dir).traffic())


def flag_update_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the transactions and amounts under each flag update, marking ambiguous values."""
    return outages.update_impact(*Inputs(spark, sf_dir).traffic())


FLAG_UPDATE_IMPACT_SQL = f"""
WITH {sql.INPUT_RECORDS}, {sql.GATE},
ruled AS (SELECT g.seq, payload FROM taken t ASOF JOIN gate g ON t.ts >= g.ts)
SELECT seq AS flag_seq, ts, flag, coalesce(NOT contains(flag, 'INACTIVE'), false) AS closes,
    coalesce(flag NOT IN ('ACTIVE', 'INACTIVE'), true) AS ambiguous, count(payload) AS governed,
    coalesce(sum({sql.AMOUNT}), 0) AS governed_amount
FROM (SELECT DISTINCT * FROM flag_log WHERE flag_key = 'gate') LEFT JOIN ruled USING (seq)
GROUP BY ALL
"""


def drop_loss_by_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize losses per account if records are dropped while the flag is exactly ACTIVE."""
    transactions_df, control = Inputs(spark, sf_dir).traffic()
    return outages.drop_losses(transactions_df, replace(control, rule=exact_active))


DROP_LOSS_BY_ACCOUNT_SQL = f"""
WITH {sql.FLAGGED_RECORDS}
SELECT account, count(*) AS received, count(*) FILTER (flag = 'ACTIVE') AS dropped,
    min(ts) FILTER (flag = 'ACTIVE') AS first_drop_ts,
    max(ts) FILTER (flag = 'ACTIVE') AS last_drop_ts,
    coalesce(sum({sql.AMOUNT}) FILTER (flag = 'ACTIVE'), 0) AS dropped_amount
FROM judged GROUP BY account HAVING dropped > 0
"""


def backlog_collect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect each account's pending payloads in arrival order."""
    return backlog.pending_lists(*Inputs(spark, sf_dir).traffic())


BACKLOG_COLLECT_SQL = f"""
WITH {sql.GATED}
SELECT shard, account, list(payload ORDER BY seq) AS payloads, count(*) AS depth,
    min(seq) AS first_seq
FROM gated WHERE release_seq IS NULL GROUP BY ALL
"""


def backlog_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the account and shard backlog sizes after each held transaction."""
    return backlog.backlog_depths(*Inputs(spark, sf_dir).traffic())


BACKLOG_DEPTH_SQL = f"""
WITH {sql.GATED}
SELECT shard, seq, account,
    row_number() OVER (PARTITION BY shard, release_seq, account ORDER BY seq) AS account_depth,
    row_number() OVER (PARTITION BY shard, release_seq ORDER BY seq) AS shard_depth
FROM gated WHERE closed
"""


def backlog_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hourly record counts and the peak and ending backlog size for each shard."""
    return backlog.hourly_timeline(*Inputs(spark, sf_dir).traffic())


BACKLOG_TIMELINE_SQL = f"""
WITH {sql.GATED},
walked AS (
    SELECT *, max(ts) OVER (PARTITION BY shard ORDER BY seq) AS clock,
        if(closed, row_number() OVER (PARTITION BY shard, release_seq ORDER BY seq), 0) AS depth
    FROM gated
)
SELECT shard, time_bucket(INTERVAL 1 HOUR, clock) AS hour_start,
    count(*) FILTER (NOT closed) AS passed, count(*) FILTER (closed) AS held,
    sum(if(closed, 0, emit_pos - 1))::BIGINT AS released,
    max(depth) AS peak_backlog, arg_max(depth, seq) AS end_backlog
FROM walked GROUP BY ALL
"""


def backlog_exposure_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's pending transaction count and amount as of ``FIRST_CUTOFF``."""
    return backlog.exposure(*Inputs(spark, sf_dir).traffic(), moment=FIRST_CUTOFF)


BACKLOG_EXPOSURE_AS_OF_SQL = f"""
WITH {sql.FLAGGED_RECORDS},
arrived AS (FROM judged QUALIFY max(ts) OVER (PARTITION BY shard ORDER BY seq) < '{FIRST_CUTOFF}'),
waiting AS (FROM arrived QUALIFY bool_and(closed) OVER (PARTITION BY shard ORDER BY seq DESC))
SELECT account, count(*) AS pending, min(ts) AS oldest_ts,
    coalesce(sum({sql.AMOUNT}), 0) AS pending_amount
FROM waiting GROUP BY account
"""


def stranded_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify shards that still have pending transactions after the gate has reopened."""
    return backlog.stranded_backlogs(*Inputs(spark, sf_dir).traffic())


STRANDED_BACKLOG_SQL = f"""
WITH {sql.GATED}
SELECT shard, count(*) FILTER (release_seq IS NULL) AS pending,
    count(DISTINCT account) FILTER (release_seq IS NULL) AS accounts,
    min(ts) FILTER (release_seq IS NULL) AS oldest_ts, max(ts) AS last_ts,
    pending > 0 AND (SELECT arg_max(closed, ts) FROM gate) IS NOT TRUE AS stranded
FROM gated GROUP BY shard
"""


def release_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each backlog release, which is the burst that the downstream system must handle."""
    return backlog.release_bursts(*Inputs(spark, sf_dir).traffic())


RELEASE_BURSTS_SQL = f"""
WITH {sql.GATED}
SELECT shard, release_seq, release_ts, count(*) AS released, count(DISTINCT account) AS accounts,
    sum(strlen(payload))::BIGINT AS payload_bytes, min(ts) AS oldest_ts
FROM gated WHERE release_seq > seq GROUP BY ALL
"""


def hold_time_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact daily hold time percentiles for replayed transactions."""
    return waits.daily_percentiles(*Inputs(spark, sf_dir).traffic())


HOLD_TIME_PERCENTILES_SQL = f"""
WITH {sql.GATED},
days AS (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS held_date, count(*) AS replayed,
        list_sort(list(greatest(epoch_us(release_ts) - epoch_us(ts), 0) // 1000)) AS waits
    FROM gated WHERE release_seq > seq GROUP BY ALL
)
SELECT held_date, replayed, waits[(50 * replayed + 99) // 100] AS p50_ms,
    waits[(95 * replayed + 99) // 100] AS p95_ms, waits[(99 * replayed + 99) // 100] AS p99_ms,
    waits[-1] AS max_ms
FROM days
"""


def approx_hold_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail hold times for each shard."""
    return waits.shard_quantiles(*Inputs(spark, sf_dir).traffic())


def policy_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the five release policies on the same input."""
    return comparisons.compare_policies(*Inputs(spark, sf_dir).traffic())


POLICY_COMPARISON_SQL = f"""
WITH {sql.EDGES},
triggered AS (
    SELECT shard, seq, min(seq) FILTER (NOT closed) OVER onwards AS level,
        min(seq) FILTER (NOT closed) OVER onwards AS append_all,
        min(seq) FILTER (NOT closed)
            OVER (PARTITION BY shard, account ORDER BY seq DESC) AS per_key,
        min(seq) FILTER (edge) OVER onwards AS edge_pass,
        min(seq) FILTER (edge) OVER (
            PARTITION BY shard ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS edge_hold
    FROM edges WINDOW onwards AS (PARTITION BY shard ORDER BY seq DESC)
),
outcomes AS (
    SELECT *, count(release_seq) OVER (PARTITION BY policy, shard, release_seq) AS size
    FROM triggered UNPIVOT INCLUDE NULLS (
        release_seq FOR policy IN (level, append_all, per_key, edge_pass, edge_hold))
)
SELECT policy, shard, count(*) FILTER (release_seq = seq) AS direct,
    count(*) FILTER (release_seq > seq) AS replayed,
    count(*) FILTER (release_seq IS NULL) AS pending, max(size) AS largest_release
FROM outcomes GROUP BY ALL
"""


def match_rule_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the main gate's outcomes under the four flag match rules."""
    return comparisons.compare_match_rules(*Inputs(spark, sf_dir).traffic())


MATCH_RULE_COMPARISON_SQL = f"""
WITH {sql.FLAGGED_RECORDS},
verdicts AS (
    SELECT shard, seq, closed AS contains, flag IS NOT DISTINCT FROM 'ACTIVE' AS exact_active,
        coalesce(regexp_full_match(flag, '[Aa][Cc][Tt][Ii][Vv][Ee]'), false) AS ignore_case,
        flag IS DISTINCT FROM 'INACTIVE' AS exact_inactive
    FROM judged
),
outcomes AS (
    SELECT *, bool_and(closed) OVER (PARTITION BY match_rule, shard ORDER BY seq DESC) AS waits
    FROM verdicts UNPIVOT (
        closed FOR match_rule IN (contains, exact_active, ignore_case, exact_inactive))
)
SELECT match_rule, shard, count(*) FILTER (NOT closed) AS direct,
    count(*) FILTER (closed AND NOT waits) AS replayed, count(*) FILTER (waits) AS pending
FROM outcomes GROUP BY ALL
"""


def backlog_size_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear regression of held record count on outage duration for each shard."""
    return models.backlog_growth(*Inputs(spark, sf_dir).traffic())


BACKLOG_SIZE_MODEL_SQL = f"""
WITH {sql.OUTAGES},
points AS (
    SELECT s.shard, (epoch_us(o.outage_end) - epoch_us(o.outage_start)) / 1e6 AS x, count(seq) AS y
    FROM (SELECT DISTINCT shard FROM txn_log) s
    LEFT JOIN outages o ON o.outage_end IS NOT NULL
    LEFT JOIN placed p ON p.shard = s.shard AND p.outage_start = o.outage_start
    GROUP BY s.shard, o.outage_start, o.outage_end
)
SELECT shard, count(x) AS outages, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept, intercept + slope * 14400 AS held_in_4h
FROM points GROUP BY shard
"""


def held_amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find held transactions unusually large for their account, for review before replay."""
    return models.amount_outliers(*Inputs(spark, sf_dir).traffic())


HELD_AMOUNT_OUTLIERS_SQL = f"""
WITH {sql.FLAGGED_RECORDS},
priced AS (SELECT *, {sql.AMOUNT} AS amount FROM judged WHERE amount > 0),
usual AS (
    SELECT account, avg(ln(amount)) AS mean, stddev_samp(ln(amount)) AS deviation
    FROM priced WHERE NOT closed GROUP BY account
    HAVING count(*) >= 10 AND count(DISTINCT amount) > 1
)
SELECT shard, seq, account, amount, (ln(amount) - mean) / deviation AS score
FROM priced JOIN usual USING (account) WHERE closed AND score > 3
"""
