"""Reports that compare release policies and match rules on the same historical data."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from sluice.functions.flags import MATCH_RULES, MatchRule
from sluice.operators.control import Control
from sluice.operators.gate import POLICIES, ReleasePolicy, order_by_arrival, status
from sluice.plans.joins import broadcast_if_small
from sluice.plans.scans import previous

_STATUSES = ("direct", "replayed", "pending")


def compare_policies(
    transactions: DataFrame,
    control: Control,
    policies: Iterable[ReleasePolicy] = POLICIES.values(),
) -> DataFrame:
    """Report direct, replayed and pending counts and the largest release per policy and shard.

    Policies with the same scope share one pass over the log.
    """
    records = control.admit(transactions)
    by_scope = defaultdict(list)
    for policy in policies:
        by_scope[policy.scope].append(policy)
    release_dfs = [
        _compute_policy_releases(records, group, transactions)
        for group in by_scope.values()
    ]
    # Most records pass through directly, so count them per shard rather than per release.
    status_col = col("status")
    count = col("count")
    replay_release_seq = when(status() == "replayed", col("release_seq"))
    releases = reduce(DataFrame.unionByName, release_dfs)
    counts = releases.groupBy(
        "policy", "shard", status().alias("status"), replay_release_seq
    ).count()
    max_replayed = F.max(when(status_col == "replayed", count).otherwise(0))
    trigger_count = F.max((status_col == "direct").cast("int"))
    return counts.groupBy("policy", "shard").agg(
        *[
            F.sum(when(status_col == name, count).otherwise(0)).alias(name)
            for name in _STATUSES
        ],
        (max_replayed + trigger_count).alias("largest_release"),
    )


def _compute_policy_releases(
    records: DataFrame, policies: list[ReleasePolicy], source: DataFrame
) -> DataFrame:
    ordered = order_by_arrival(records, source, policies[0].scope)
    if any(policy.edges_only for policy in policies):
        ordered = ordered.scan(was_closed=previous(col("closed")))
    triggers = {policy.name: policy.from_trigger(col("seq")) for policy in policies}
    return ordered.scan(**triggers).rows.unpivot(
        ["shard", "seq"], list(triggers), "policy", "release_seq"
    )


def compare_match_rules(
    transactions: DataFrame,
    control: Control,
    rules: Mapping[str, MatchRule] = MATCH_RULES,
) -> DataFrame:
    """Count the level policy's direct, replayed and pending records per match rule and shard.

    Only each shard's last open-gate record matters, so no sort is needed.
    """
    closed_cols = [rule(col("flag")).alias(name) for name, rule in rules.items()]
    records = control.admit(transactions).select("shard", "seq", *closed_cols)

    def unpivot_rules(df: DataFrame) -> DataFrame:
        return df.unpivot(["shard", "seq"], list(rules), "match_rule", "closed")

    group_keys = ["match_rule", "shard"]
    closed = col("closed")
    last_open = (
        unpivot_rules(records)
        .where(~closed)
        .groupBy(*group_keys)
        .agg(F.max("seq").alias("last_open"))
    )
    is_released = coalesce(col("seq") < col("last_open"), lit(False))
    return (
        unpivot_rules(records.distinct())
        .join(broadcast_if_small(last_open), group_keys, "left")
        .groupBy(*group_keys)
        .agg(
            count_if(~closed).alias("direct"),
            count_if(closed & is_released).alias("replayed"),
            count_if(closed & ~is_released).alias("pending"),
        )
    )
