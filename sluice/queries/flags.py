"""Queries that evaluate flags and join them to transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluice.functions.envelopes import build_envelope
from sluice.functions.flags import MATCH_RULES
from sluice.operators.control import flag_periods, with_current_flags
from sluice.operators.joins import interval_join
from sluice.operators.records import drop_null_payloads
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import Inputs
from sluice.reports.backlog import falling_edges


def join_lookup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each transaction to the current global flag and its account's current flag."""
    inputs = Inputs(spark, sf_dir)
    joined = with_current_flags(*inputs.traffic(), inputs.read("account_flags"))
    return joined.select(
        "shard", "seq", "account", "payload", "gate_flag", "account_flag"
    )


JOIN_LOOKUP_LATEST_SQL = f"""
SELECT shard, seq, account, payload, {sql.CURRENT_FLAG} AS gate_flag, account_flag
FROM txn_log LEFT JOIN (
    SELECT shard, account, arg_max_null(flag, seq) AS account_flag FROM account_flags GROUP BY ALL
) USING (shard, account)
WHERE payload IS NOT NULL
"""


def join_flag_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each transaction to the global flag update in effect at its timestamp."""
    transactions, control = Inputs(spark, sf_dir).traffic()
    joined = control.attach(drop_null_payloads(transactions), source=transactions)
    return joined.select("shard", "seq", "ts", "account", "flag", "flag_seq", "flag_ts")


JOIN_FLAG_ASOF_SQL = f"""
WITH {sql.GATE}
SELECT shard, t.seq, t.ts, account, flag, g.seq AS flag_seq, g.ts AS flag_ts
FROM txn_log t ASOF LEFT JOIN gate g ON t.ts >= g.ts WHERE payload IS NOT NULL
"""


def envelope_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each transaction as ``flag::payload``, using the flag in effect at its timestamp."""
    transactions, control = Inputs(spark, sf_dir).traffic()
    envelope = build_envelope(col("flag"), col("payload")).alias("envelope")
    return control.admit(transactions).select("shard", "seq", "account", envelope)


ENVELOPE_TAG_SQL = f"""
WITH {sql.GATE}
SELECT shard, t.seq, account, coalesce(flag, 'INACTIVE') || '::' || payload AS envelope
FROM txn_log t ASOF LEFT JOIN gate g ON t.ts >= g.ts WHERE payload IS NOT NULL
"""


def join_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join transactions to their account's flag events up to 30 seconds before or after."""
    inputs = Inputs(spark, sf_dir)
    pairs = interval_join(inputs.read("txn_log"), inputs.read("account_flags"))
    envelope = build_envelope(col("flag"), col("payload")).alias("envelope")
    return pairs.select("shard", "seq", "flag_seq", "account", "pair_ts", envelope)


JOIN_INTERVAL_SQL = f"""
WITH {sql.PAIRS}
SELECT shard, seq, flag_seq, account, pair_ts, flag || '::' || payload AS envelope FROM pairs
"""


def flag_predicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate whether each account flag closes the gate under each of the four match rules."""
    rule_cols = [
        rule(col("flag")).alias(f"by_{name}") for name, rule in MATCH_RULES.items()
    ]
    return (
        Inputs(spark, sf_dir)
        .read("account_flags")
        .select("shard", "seq", "flag", *rule_cols)
    )


FLAG_PREDICATES_SQL = """
SELECT shard, seq, flag, coalesce(NOT contains(flag, 'INACTIVE'), false) AS by_contains,
    flag IS NOT DISTINCT FROM 'ACTIVE' AS by_exact_active,
    coalesce(regexp_full_match(flag, '[Aa][Cc][Tt][Ii][Vv][Ee]'), false) AS by_ignore_case,
    flag IS DISTINCT FROM 'INACTIVE' AS by_exact_inactive
FROM account_flags
"""


def flag_carry_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert account flag updates to validity periods (SCD Type 2)."""
    return flag_periods(Inputs(spark, sf_dir).read("account_flags"))


FLAG_CARRY_FORWARD_SQL = """
SELECT shard, seq, account, coalesce(f.flag, 'INACTIVE') AS flag,
    coalesce(lag(f.flag) OVER history, 'INACTIVE') AS previous_flag,
    ts AS valid_from, lead(ts) OVER history AS valid_to
FROM (SELECT DISTINCT * FROM account_flags WHERE account IS NOT NULL) f
WINDOW history AS (PARTITION BY shard, account ORDER BY ts, seq)
"""


def flag_falling_edge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the transactions at which a shard's gate state changes from closed to open."""
    return falling_edges(*Inputs(spark, sf_dir).traffic())


FLAG_FALLING_EDGE_SQL = f"""
WITH {sql.GATED}
SELECT shard, seq, ts, account, lag(seq) OVER arrival AS previous_seq, emit_pos - 1 AS closed_run
FROM gated WINDOW arrival AS (PARTITION BY shard ORDER BY seq)
QUALIFY NOT closed AND lag(closed, 1, true) OVER arrival
"""
