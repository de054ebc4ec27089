"""Row-level filtering, routing, decoding and validation. None of these requires a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, struct, when

from sluice.functions import envelopes, payloads, wire
from sluice.functions.flags import coalesce_inactive

# Payments without an account are distributed across this many accounts by payment ID.
DEFAULT_ACCOUNTS = 100


def drop_null_payloads(log: DataFrame) -> DataFrame:
    """Drop records with a null payload. Empty payloads are valid gate input and are kept."""
    return log.where(col("payload").isNotNull())


def stamp(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Replace ``payload`` with an ``out_value`` timestamped by ``clock`` (default: ``ts``)."""
    out_value = payloads.format_processed_payload(
        col("payload"), col("ts") if clock is None else clock
    )
    return records.withColumn("out_value", out_value).drop("payload")


def transform_values(log: DataFrame, logic: Callable[[Column], Column]) -> DataFrame:
    """Set ``out_value`` to ``logic(record)`` and drop records where the result is null.

    ``record`` is a struct of all columns, so ``logic`` can be any expression or pandas UDF.
    """
    # explode() blocks predicate pushdown, so logic is evaluated once per record instead of twice.
    transformed = log.withColumn(
        "out_value", explode(array(logic(struct(*log.columns))))
    )
    return transformed.where(col("out_value").isNotNull())


def split_by_value(log: DataFrame) -> DataFrame:
    """Route records to ``output``, or to ``buffer`` with an empty value if the payload is null."""
    side = when(col("payload").isNull(), "buffer").otherwise("output")
    return log.withColumns({"side": side, "out_value": coalesce("payload", lit(""))})


def branch(log: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Set ``branch`` to the index of the first matching condition and drop unmatched records."""
    cases = [when(condition, index) for index, condition in enumerate(conditions)]
    branched = log.withColumn("branch", coalesce(*cases, lit(None).cast("int")))
    return branched.where(col("branch").isNotNull())


def validate(transactions: DataFrame) -> DataFrame:
    """Add each record's format validation result (``verdict``) and parsed ``amount``."""
    account = col("account")
    payload = col("payload")
    return transactions.withColumns(
        {
            "verdict": payloads.validation_result(account, payload),
            "amount": payloads.amount(payload),
        }
    )


def parse_envelopes(log: DataFrame) -> DataFrame:
    """Split ``flag::payload`` envelopes into two columns and skip those without a separator."""
    flag, payload = envelopes.split_envelope(col("envelope"))
    valid_records = log.where(envelopes.has_separator(col("envelope")))
    return valid_records.withColumns({"flag": flag, "payload": payload}).drop(
        "envelope"
    )


def parse_suffix_envelopes(log: DataFrame) -> DataFrame:
    """Split ``payload::flag`` envelopes. Without a separator, the flag defaults to ``INACTIVE``."""
    payload, flag = envelopes.split_envelope(col("envelope"))
    non_null = log.where(col("envelope").isNotNull())
    return non_null.withColumns(
        {"payload": payload, "flag": coalesce_inactive(flag)}
    ).drop("envelope")


def decode(wire_records: DataFrame) -> DataFrame:
    """Decode the key and value to text and flag whether both are well-formed UTF-8."""
    key = col("key_bytes")
    value = col("value_bytes")
    return wire_records.withColumns(
        {
            "record_key": wire.to_text(key),
            "record_value": wire.to_text(value),
            "well_formed": wire.is_valid_utf8(key) & wire.is_valid_utf8(value),
        }
    )


def as_transactions(decoded: DataFrame) -> DataFrame:
    """Map the decoded key and value to ``account`` and ``payload``."""
    return decoded.withColumns(
        {"account": col("record_key"), "payload": col("record_value")}
    )


def as_control(decoded: DataFrame) -> DataFrame:
    """Map the decoded key and value to ``flag_key`` and ``flag``."""
    return decoded.withColumns(
        {"flag_key": col("record_key"), "flag": col("record_value")}
    )


def encode(transactions: DataFrame) -> DataFrame:
    """Replace ``account`` and ``payload`` with serialized ``key_bytes`` and ``value_bytes``."""
    key = wire.to_bytes(col("account"))
    value = wire.to_bytes(col("payload"))
    encoded = transactions.withColumns({"key_bytes": key, "value_bytes": value})
    return encoded.drop("account", "payload")


def payments_as_transactions(payments: DataFrame, num_shards: int) -> DataFrame:
    """Derive ``account``, ``payload`` and ``shard`` for each payment with a non-null amount."""
    default_account_no = pmod("payment_id", lit(DEFAULT_ACCOUNTS)) + 1
    account = payloads.account_key(coalesce("account_no", default_account_no))
    return payments.where(col("amount").isNotNull()).select(
        "payment_id",
        "ts",
        account.alias("account"),
        payloads.amount_payload(col("amount")).alias("payload"),
        wire.shard_for_key(account, num_shards).alias("shard"),
    )
