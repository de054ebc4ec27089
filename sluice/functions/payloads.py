"""The transaction record format: key ``account-N``, payload ``{"amount":"N.NN"}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    unix_millis,
    upper,
    when,
)

# Record format constants, and the marker that forwarding jobs append to a payload.
ACCOUNT_PREFIX = "account-"
AMOUNT_PATTERN = r'^\{"amount":"(-?[0-9]{1,12}\.[0-9]{2})"'
PROCESSED_MARKER = " | processed at "


def account_key(account_no: Column) -> Column:
    """Build the record key for an account number."""
    return concat(lit(ACCOUNT_PREFIX), account_no.cast("string"))


def amount_payload(whole_units: Column) -> Column:
    """Build the payload for an amount in whole currency units."""
    return concat(lit('{"amount":"'), whole_units.cast("string"), lit('.00"}'))


def amount(payload: Column) -> Column:
    """Extract the amount from the start of a payload, or return null if there is none."""
    return nullif(regexp_extract(payload, AMOUNT_PATTERN, 1), lit("")).cast(
        "decimal(14,2)"
    )


def total_amount(amounts: Column) -> Column:
    """Sum amounts into a decimal wide enough for any history, returning 0 if there are none."""
    return coalesce(F.sum(amounts), lit(0)).cast("decimal(38,2)")


def cents_payload(payload: Column) -> Column:
    """Return ``{"cents":N}`` for a payload with a positive amount, otherwise null."""
    cents = (amount(payload) * 100).cast("bigint")
    zero = lit(0)
    positive_cents = nullif(greatest(cents, zero), zero)
    return concat(lit('{"cents":'), positive_cents.cast("string"), lit("}"))


def byte_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a string, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def format_processed_payload(payload: Column, processed_at: Column) -> Column:
    """Uppercase the payload and append the processing time in epoch milliseconds."""
    return concat(
        upper(payload), lit(PROCESSED_MARKER), unix_millis(processed_at).cast("string")
    )


def validation_result(account: Column, payload: Column) -> Column:
    """Return the record's first validation error, or ``ok``."""
    return (
        when(byte_size(payload) == 0, "no_payload")
        .when(byte_size(account) == 0, "no_account")
        .when(~account.rlike(rf"\A{ACCOUNT_PREFIX}[0-9]+\z"), "bad_account")
        .when(~payload.rlike(AMOUNT_PATTERN), "no_amount")
        .when(payload.contains(";;") | payload.endswith(";"), "separator")
        .otherwise("ok")
    )
