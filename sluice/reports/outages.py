"""Reports on the impact of outages, the periods when the gate is closed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from sluice.functions.flags import MATCH_RULES
from sluice.functions.payloads import amount, total_amount
from sluice.functions.times import utc_date
from sluice.operators.control import Control, with_outage
from sluice.operators.records import drop_null_payloads

# 2^14 registers keep the standard error of a distinct count under 1%.
_HLL_PRECISION = 14


def held_in_outages(
    transactions: DataFrame, outages: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated records within outages, with the outage bounds and the given columns."""
    joined = with_outage(drop_null_payloads(transactions), outages, transactions)
    outage_records = joined.where(col("outage_start").isNotNull())
    return outage_records.select("shard", "seq", *outages.columns, *columns).distinct()


def outage_report(transactions: DataFrame, control: Control) -> DataFrame:
    """Summarize every outage: held records, affected accounts and shards, and total held amount."""
    outages = control.outages()
    amount_col = amount(col("payload")).alias("amount")
    held = held_in_outages(transactions, outages, "account", amount_col)
    by_outage = (
        held.groupBy("outage_start", "shard", "account")
        .agg(count("*").alias("held"), F.sum("amount").alias("amount"))
        .unionByName(outages, allowMissingColumns=True)
        .groupBy("outage_start")
    )
    return by_outage.agg(
        F.max("outage_end").alias("outage_end"),
        coalesce(F.sum("held"), lit(0)).alias("held"),
        count_distinct("account").alias("accounts"),
        count_distinct("shard").alias("shards"),
        total_amount(col("amount")).alias("held_amount"),
    )


def top_held_accounts(
    transactions: DataFrame, control: Control, places: int = 10
) -> DataFrame:
    """Return the top ``places`` accounts by held record count in each outage.

    Spark applies the top-N limit per task before the shuffle, so long outages do not cause skew.
    """
    rank_window = Window.partitionBy("outage_start").orderBy(desc("held"), "account")
    return (
        held_in_outages(transactions, control.outages(), "account")
        .where(col("account").isNotNull())
        .groupBy("outage_start", "account")
        .agg(count("*").alias("held"))
        .select(
            "outage_start",
            row_number().over(rank_window).alias("place"),
            "account",
            "held",
        )
        .where(col("place") <= places)
    )


def affected_accounts(transactions: DataFrame, control: Control) -> DataFrame:
    """Count held records per UTC day and estimate daily and trailing 7-day distinct accounts.

    One HyperLogLog sketch is built per day, and the weekly estimate uses the union of seven.
    """
    # Hash first so the sketch counts empty-string accounts, which it would otherwise skip.
    account_hash = when(col("account").isNotNull(), xxhash64("account")).alias(
        "account"
    )
    daily_sketches = (
        control.admit(transactions)
        .where("closed")
        .select("shard", "seq", utc_date(col("ts")).alias("day"), account_hash)
        .distinct()
        .groupBy("day")
        .agg(
            count("*").alias("held"),
            hll_sketch_agg("account", _HLL_PRECISION).alias("sketch"),
        )
    )
    is_same_day = col("day") == col("held_date")
    return (
        daily_sketches.withColumn(
            "held_date", explode(array(*[date_add("day", n) for n in range(7)]))
        )
        .groupBy("held_date")
        .agg(
            F.max(when(is_same_day, col("held"))).alias("held"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "accounts_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts_week"),
        )
        .where(col("held").isNotNull())
    )


def update_impact(transactions: DataFrame, control: Control) -> DataFrame:
    """Return each flag update with the count and total amount of the records it applied to.

    An update is ``ambiguous`` if the match rules disagree on it, meaning two gates reading the
    same control log could handle those records differently.
    """
    flag = col("flag")
    updates = control.updates.select(
        col("seq").alias("flag_seq"), "ts", "flag"
    ).distinct()
    update_totals = (
        control.attach(drop_null_payloads(transactions), source=transactions)
        .select("shard", "seq", "flag_seq", amount(col("payload")).alias("amount"))
        .distinct()
        .groupBy("flag_seq")
        .agg(count("*").alias("governed"), F.sum("amount").alias("amount"))
    )
    closed_cols = [rule(flag) for rule in MATCH_RULES.values()]
    return updates.join(update_totals, "flag_seq", "left").select(
        *updates.columns,
        control.rule(flag).alias("closes"),
        (least(*closed_cols) != greatest(*closed_cols)).alias("ambiguous"),
        coalesce("governed", lit(0)).alias("governed"),
        coalesce("amount", lit(0)).cast("decimal(38,2)").alias("governed_amount"),
    )


def drop_losses(transactions: DataFrame, control: Control) -> DataFrame:
    """Report each account's losses if records arriving while the gate is closed are dropped."""
    is_dropped = col("closed")
    return (
        control.admit(transactions)
        .select(
            "shard",
            "seq",
            "account",
            when(is_dropped, col("ts")).alias("drop_ts"),
            when(is_dropped, amount(col("payload"))).alias("amount"),
        )
        .distinct()
        .groupBy("account")
        .agg(
            count("*").alias("received"),
            count("drop_ts").alias("dropped"),
            F.min("drop_ts").alias("first_drop_ts"),
            F.max("drop_ts").alias("last_drop_ts"),
            total_amount(col("amount")).alias("dropped_amount"),
        )
        .where(col("dropped") > 0)
    )
