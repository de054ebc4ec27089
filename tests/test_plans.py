"""Test that hot-key plans match reference results and distribute rows across tasks."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sluice.plans import joins, scans
from sluice.plans.ordered import order_within_groups
from sluice.plans.sampling import (
    MAX_TASK_ROWS_KEY,
    SMALL_INPUT_ROWS_KEY,
    compute_table_stats,
)
from sluice.plans.scratch import CHECKPOINT_DIR, create_scratch_folder, materialize
from sluice.plans.search import with_rank
from sluice.sources.schemas import TRANSACTIONS
from tests.awkward import EdgeCaseGenerator
from tests.support import collect_dicts, make_dataframe, get_physical_plan, values

SCHEMA = f"{TRANSACTIONS}, value bigint"


def make_log_with_values() -> list[dict]:
    """Generate edge case records with long runs of nulls in the value column."""
    return [
        row | {"value": None if row["seq"] // 400_000 % 2 else row["seq"] % 17 - 8}
        for row in EdgeCaseGenerator(seed=3).transactions(500)
    ]


def compute_expected_scans(
    rows: list[dict], partition_by: list[str], order_by: list[str]
) -> dict:
    groups, expected = defaultdict(list), {}
    for row in {(row["shard"], row["seq"]): row for row in rows}.values():
        groups[tuple(row[name] for name in partition_by)].append(row)
    for group in groups.values():
        group.sort(
            key=lambda row: [(row[name] is not None, row[name]) for name in order_by]
        )
        for index, row in enumerate(group):
            preceding, current, following = (
                [row["value"] for row in frame if row["value"] is not None]
                for frame in (group[:index], [row], group[index + 1 :])
            )
            expected[row["shard"], row["seq"]] = {
                "position": index + 1,
                "running_sum": sum(preceding + current),
                "running_max": max(preceding + current, default=None),
                "running_min": min(preceding + current, default=None),
                "latest": [None, *preceding, *current][-1],
                "previous": [None, *preceding][-1],
                "upcoming": [*current, *following, None][0],
                "following": [*following, None][0],
                "next_position": index + 2 if index + 1 < len(group) else None,
            }
    return expected


def assert_scans_match_reference(
    spark, partition_by: list[str], order_by: list[str]
) -> None:
    rows = make_log_with_values()
    scan_names = (
        "running_sum running_max running_min latest previous upcoming following".split()
    )
    value_scans = {name: getattr(scans, name)(col("value")) for name in scan_names}
    scanned = (
        order_within_groups(make_dataframe(spark, rows, SCHEMA), partition_by, order_by)
        .distinct()
        .scan(position=scans.position(), **value_scans)
        .scan(next_position=scans.following(col("position")))
    )
    actual = collect_dicts(scanned.rows.drop("ts", "account", "payload", "value"))
    expected = compute_expected_scans(rows, partition_by, order_by)
    assert len(actual) == len(expected)
    assert {(row.pop("shard"), row.pop("seq")): row for row in actual} == expected


@pytest.mark.parametrize(
    "by, on",
    [
        (["shard"], ["seq"]),
        (["shard", "account", "payload"], ["seq"]),
        (["shard"], ["account", "seq"]),
        (["account"], ["ts", "shard", "seq"]),
        ([], ["ts", "shard", "seq"]),
    ],
)
def test_scans_over_split_groups(spark, split_everything, by, on):
    assert_scans_match_reference(spark, by, on)


def test_scans_over_small_input(spark):
    assert_scans_match_reference(spark, ["shard"], ["seq"])


def test_scans_with_recursively_split_summaries(spark, split_everything):
    spark.conf.set(MAX_TASK_ROWS_KEY, "100")
    try:
        df = spark.range(-300, 300).select((col("id") * 2**27).alias("seq"))
        assert not compute_table_stats(df).fits_one_task
        numbered_df = (
            order_within_groups(df, [], ["seq"]).scan(number=scans.position()).rows
        )
        assert values(numbered_df, "seq", "number") == [
            ((n - 301) * 2**27, n) for n in range(1, 601)
        ]
    finally:
        spark.conf.unset(MAX_TASK_ROWS_KEY)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row["task"]
        for row in collect_dicts(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("on", [["seq"], ["name", "seq"]])
def test_hot_key_is_distributed_across_tasks(spark, split_everything, on):
    columns = "id div 7000 AS shard", "id * 4096 AS seq", "md5(hex(id)) AS name"
    df = spark.range(8000).selectExpr(*columns)
    numbered_df = (
        order_within_groups(df, ["shard"], on).scan(number=scans.position()).rows
    )
    assert largest_task_share(numbered_df) < 0.3


def test_scan_without_hot_keys_needs_no_join(spark, split_everything):
    df = spark.range(4000).selectExpr("id % 500 AS account", "id AS seq")
    plan = get_physical_plan(
        order_within_groups(df, ["account"], ["seq"]).scan(number=scans.position()).rows
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_hot_key_rows_are_shuffled_and_sorted_once(spark, split_everything):
    df = spark.range(4000).selectExpr("nullif(id % 3, 0) AS shard", "id * 999 AS seq")
    ordered = order_within_groups(df, ["shard"], ["seq"]).distinct()
    plan = get_physical_plan(ordered.scan(later=scans.following(col("seq"))).rows)
    plan_above_source = plan[: plan.index("Range")]
    assert plan_above_source.count("Exchange") == plan_above_source.count("Sort ") == 1


@pytest.mark.parametrize("copied, merged_early", [(1500, True), (10, False)])
def test_deduplicates_before_shuffle_only_with_many_duplicates(
    spark, split_everything, copied, merged_early
):
    df = spark.range(3000).selectExpr(
        "id % 2 AS shard", f"greatest(id, {copied}) AS seq"
    )
    deduplicated_df = order_within_groups(df, ["shard"], ["seq"]).distinct().rows
    assert (
        "HashAggregate" in get_physical_plan(deduplicated_df).split("Exchange")[-1]
    ) == merged_early
    assert deduplicated_df.count() == 3001 - copied


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 100])
def test_with_rank_matches_bisect_right(spark, size):
    bounds = sorted(random.Random(size).choices(range(40), k=size))
    ranked_df = with_rank(
        spark.range(-1, 42), "rank", col("id"), [str(bound) for bound in bounds]
    )
    assert values(ranked_df, "id", "rank") == [
        (n, bisect_right(bounds, n)) for n in range(-1, 42)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, split_everything, how):
    skewed_df = spark.range(900).selectExpr(
        "id AS seq", "nullif(if(id < 600, id % 3, id), 2) AS key"
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    salted_df = joins.salted_join(skewed_df, lookup_df, ["key"], how, skewed_df)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert values(salted_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_salted_join_distributes_duplicates_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_ROWS_KEY, "10")
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    duplicates_df = session.range(6400, numPartitions=64).selectExpr(
        "id div 6400 AS key", "7 AS seq"
    )
    lookup_df = session.range(3).selectExpr("id AS key")
    assert (
        largest_task_share(
            joins.salted_join(duplicates_df, lookup_df, ["key"], "inner", duplicates_df)
        )
        < 0.4
    )


@pytest.mark.parametrize(
    "limit, bound", [("MAX_BROADCAST_ROWS", 49), ("MAX_BROADCAST_BYTES", 100)]
)
def test_broadcasts_only_tables_within_limits(spark, monkeypatch, limit, bound):
    df = spark.range(50)
    assert "LocalTableScan" in get_physical_plan(joins.broadcast_if_small(df))
    monkeypatch.setattr(joins, limit, bound)
    assert joins.broadcast_if_small(df) is df


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
