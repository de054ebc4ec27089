"""Record-level routing, parsing and validation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluice.functions.flags import contains
from sluice.functions.payloads import cents_payload
from sluice.jobs.logs import branch_log, split_log, validate_log
from sluice.operators import records
from sluice.plans.scratch import create_scratch_folder
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import Inputs


def split_null_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write records with null and non-null payloads to separate folders."""
    split_df = split_log(
        spark, Inputs(spark, sf_dir).path("txn_log"), create_scratch_folder(spark)
    )
    return split_df.select("shard", "seq", "account", "side", "out_value")


SPLIT_NULL_VALUES_SQL = """
SELECT shard, seq, account, CASE WHEN payload IS NULL THEN 'buffer' ELSE 'output' END AS side,
    coalesce(payload, '') AS out_value
FROM txn_log
"""


def branch_first_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route records by the first of four conditions they match, with one folder per branch."""
    conditions = [
        "contains(payload, ';;')",
        "account IS NULL",
        "startswith(payload, '{')",
        "payload IS NULL",
    ]
    source_path = Inputs(spark, sf_dir).path("txn_log")
    return branch_log(
        spark, source_path, create_scratch_folder(spark), conditions
    ).drop("ts")


BRANCH_FIRST_MATCH_SQL = """
SELECT shard, seq, account, payload,
    CASE WHEN contains(payload, ';;') THEN 0 WHEN account IS NULL THEN 1
        WHEN starts_with(payload, '{') THEN 2 WHEN payload IS NULL THEN 3 END AS branch
FROM txn_log WHERE branch IS NOT NULL
"""


def caller_record_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a caller-supplied record transform that converts positive amounts to cents."""
    transactions_df = Inputs(spark, sf_dir).read("txn_log")
    converted_df = records.transform_values(
        transactions_df, lambda record: cents_payload(record["payload"])
    )
    return converted_df.select("shard", "seq", "account", "out_value")


CALLER_RECORD_TRANSFORM_SQL = f"""
SELECT shard, seq, account, '{{"cents":' || (amount * 100)::BIGINT || '}}' AS out_value
FROM (SELECT *, {sql.AMOUNT} AS amount FROM txn_log) WHERE amount > 0
"""


def payload_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed transactions and return every transaction's validation result."""
    validated_df = validate_log(
        spark, Inputs(spark, sf_dir).path("txn_log"), create_scratch_folder(spark)
    )
    return validated_df.select("shard", "seq", "verdict", "amount")


PAYLOAD_VALIDATION_SQL = f"""
SELECT shard, seq, CASE
    WHEN coalesce(payload, '') = '' THEN 'no_payload'
    WHEN coalesce(account, '') = '' THEN 'no_account'
    WHEN NOT regexp_full_match(account, 'account-[0-9]+') THEN 'bad_account'
    WHEN amount IS NULL THEN 'no_amount'
    WHEN contains(payload || ';', ';;') THEN 'separator'
    ELSE 'ok' END AS verdict, amount
FROM (SELECT DISTINCT *, {sql.AMOUNT} AS amount FROM txn_log)
"""


def envelope_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse ``flag::payload`` envelopes, dropping malformed ones."""
    parsed_df = records.parse_envelopes(Inputs(spark, sf_dir).read("envelope_log"))
    return parsed_df.select("shard", "seq", "account", "flag", "payload")


ENVELOPE_SPLIT_SQL = """
SELECT shard, seq, account, split_part(envelope, '::', 1) AS flag,
    envelope[strpos(envelope, '::') + 2:] AS payload
FROM envelope_log WHERE contains(envelope, '::')
"""


def envelope_split_suffix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse ``payload::flag`` envelopes and mark whether each flag closes the gate."""
    parsed_df = records.parse_suffix_envelopes(
        Inputs(spark, sf_dir).read("envelope_log")
    )
    is_closed = contains(col("flag")).alias("closed")
    return parsed_df.select("shard", "seq", "account", "payload", "flag", is_closed)


ENVELOPE_SPLIT_SUFFIX_SQL = """
SELECT shard, seq, account, split_part(envelope, '::', 1) AS payload,
    CASE WHEN contains(envelope, '::') THEN envelope[strpos(envelope, '::') + 2:]
        ELSE 'INACTIVE' END AS flag,
    NOT contains(flag, 'INACTIVE') AS closed
FROM envelope_log WHERE envelope IS NOT NULL
"""
