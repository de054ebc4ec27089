"""Tests for approximate and non-deterministic queries against exact results and error bounds."""

import math
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import avg, col

from sluice.queries import delivery, holds, live, logs, streams, traffic
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import Inputs
from sluice.reports.models import traffic_forecast
from tests.awkward import EdgeCaseGenerator, write_dataset
from tests.oracle import assert_matches_sql, fetch_columns, fetch_rows
from tests.support import START, collect_dicts, record, transactions, values


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, sample_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    logs = EdgeCaseGenerator(seed=8).logs(600) if request.param == "awkward" else {}
    return write_dataset(logs, tmp_path_factory.mktemp(request.param))


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_numbered_from_zero(pairs) -> None:
    assert all(seqs == [*range(len(seqs))] for seqs in group_by_key(pairs).values())


def test_approx_held_accounts_is_within_tolerance(spark, folder):
    date_expr = "(ts AT TIME ZONE 'UTC')::DATE"
    query = f"WITH {sql.FLAGGED_RECORDS} SELECT {date_expr}, account FROM judged WHERE closed"
    held_by_date = group_by_key(fetch_rows(query, folder))
    actual = {
        row["held_date"]: row
        for row in collect_dicts(holds.approx_held_accounts(spark, folder))
    }
    assert actual.keys() == held_by_date.keys()
    for date, row in actual.items():
        assert row["held"] == len(held_by_date[date])
        for column, days in (("accounts_day", 1), ("accounts_week", 7)):
            accounts = {
                a
                for lag in range(days)
                for a in held_by_date.get(date - timedelta(lag), [])
            }
            assert row[column] == pytest.approx(len(accounts - {None}), rel=0.05, abs=2)


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, folder):
    wait_expr = "greatest(epoch_us(release_ts) - epoch_us(ts), 0) // 1000"
    query = f"WITH {sql.GATED} SELECT shard, {wait_expr} FROM gated WHERE release_seq > seq ORDER BY ALL"
    waits = group_by_key(fetch_rows(query, folder))
    quantiles_df = holds.approx_hold_quantiles(spark, folder)
    actual = values(quantiles_df, "shard", "pct", "replayed", "wait_ms")
    expected_counts = [
        (shard, pct, len(waits[shard])) for shard in waits for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected_counts
    for shard, pct, count, wait_ms in actual:
        min_rank = math.floor(count * (pct - 0.5) / 100)
        max_rank = math.ceil(count * (pct + 0.5) / 100)
        assert (
            waits[shard][max(min_rank, 1) - 1] <= wait_ms <= waits[shard][max_rank - 1]
        )


def test_heavy_hitters_include_frequent_and_exclude_rare_accounts(spark, folder):
    query = (
        "SELECT account, count(*) FROM txn_log WHERE account IS NOT NULL GROUP BY ALL"
    )
    counts = Counter(dict(fetch_rows(query, folder)))
    actual = {
        row["account"]: row
        for row in collect_dicts(streams.approx_heavy_accounts(spark, folder))
    }
    total = counts.total()
    assert actual.keys() >= {
        account for account in counts if counts[account] >= total / 100
    }
    for account, row in actual.items():
        assert counts[account] >= total / 200
        assert abs(row["estimated_count"] - counts[account]) <= total / 400
        assert row["total_count"] == total


def test_undelivered_screen_matches_exact_anti_join(spark, folder):
    query = f"""WITH {sql.INPUT_RECORDS} SELECT shard, seq, ts, account FROM taken t ANTI JOIN sink_log s
        ON t.shard = s.shard AND t.account IS NOT DISTINCT FROM s.account AND t.payload = s.payload
        ORDER BY ALL"""
    result_df = delivery.approx_undelivered_screen(spark, folder)
    assert values(result_df, *result_df.columns) == fetch_rows(query, folder)


def test_ingest_matches_python_utf8_decoding(spark, folder):
    query = "SELECT DISTINCT topic, shard, seq, ts, key_bytes, value_bytes FROM wire_records"
    expected = []
    for topic, shard, seq, ts, *raw_fields in fetch_rows(
        f"{query} ORDER BY ALL", folder
    ):
        texts = [
            None if raw is None else raw.decode(errors="replace") for raw in raw_fields
        ]
        is_valid_utf8 = all(
            text is None or text.encode() == raw for text, raw in zip(texts, raw_fields)
        )
        kind = {"input": "transaction", "control": "control"}.get(topic, "unknown")
        expected.append((topic, shard, seq, ts, kind, *texts, is_valid_utf8))
    result_df = streams.ingest_wire_records(spark, folder)
    assert values(result_df, *result_df.columns) == expected


def test_published_payments_are_partitioned_by_account_and_ordered(spark, folder):
    query = """SELECT payment_id, ts,
        'account-' || coalesce(account_no, (payment_id % 100 + 100) % 100 + 1),
        '{"amount":"' || amount || '.00"}'
        FROM payment_rows WHERE amount IS NOT NULL ORDER BY ALL"""
    result_df = logs.publish_transactions(spark, folder)
    rows = values(result_df, "payment_id", "ts", "account", "payload", "shard", "seq")
    assert [row[:4] for row in rows] == fetch_rows(query, folder)
    assert_numbered_from_zero(row[4:] for row in rows)
    assert_evenly_distributed({(row[2], row[4]) for row in rows}, shards=6, most=1 / 3)


def assert_evenly_distributed(
    assignments: set[tuple[str, int]], shards: int, most: float
) -> None:
    assert len(assignments) == len(dict(assignments))
    for shard, account_count in Counter(shard for _, shard in assignments).items():
        assert 0 <= shard < shards
        assert account_count <= most * len(assignments) + 10


def test_resharding_preserves_records_and_order(spark, folder):
    result_df = logs.reshard_log(spark, folder)
    rows = values(
        result_df, "shard", "seq", "account", "payload", "new_shard", "new_seq"
    )
    query = "SELECT DISTINCT shard, seq, account, payload FROM txn_log ORDER BY ALL"
    assert [row[:4] for row in rows] == fetch_rows(query, folder)
    assert_numbered_from_zero(sorted(row[4:] for row in rows))
    assert_evenly_distributed(
        {(row[2], row[4]) for row in rows if row[2] is not None}, 48, most=1 / 24
    )
    seqs_by_shard_pair = group_by_key(((row[0], row[4]), row[5]) for row in rows)
    assert all(new_seqs == sorted(new_seqs) for new_seqs in seqs_by_shard_pair.values())


def test_rebalance_plan_balances_load_within_tolerance(spark, folder):
    query = "SELECT account, count(DISTINCT (shard, seq)) FROM txn_log WHERE account IS NOT NULL"
    plan_df = logs.shard_rebalance_plan(spark, folder)
    rows = values(plan_df, "account", "record_count", "new_shard", "shard_load")
    assert [row[:2] for row in rows] == fetch_rows(
        f"{query} GROUP BY ALL ORDER BY ALL", folder
    )
    mean_load = sum(row[1] for row in rows) / 48
    for (shard, load), counts in group_by_key(
        (row[2:], row[1]) for row in rows
    ).items():
        assert 0 <= shard < 48
        assert load == sum(counts)
        assert load - min(counts) <= 1.05 * mean_load


def test_relay_output_matches_two_stream_gate(spark, folder):
    query = f"""WITH
    txn_log AS (
        SELECT shard, seq, ts, key_bytes AS account, value_bytes AS payload
        FROM wire_records WHERE topic = 'input'),
    flag_log AS (
        SELECT seq, ts, 'gate' AS flag_key, value_bytes::VARCHAR AS flag
        FROM wire_records WHERE topic = 'control' AND key_bytes = 'gate')
    SELECT shard, seq, out_ts FROM ({streams.HOLD_RELEASE_TWO_STREAMS_SQL}) ORDER BY ALL"""
    result_df = streams.broker_to_broker_relay(spark, folder)
    assert values(result_df, "shard", "source_seq", "ts") == fetch_rows(query, folder)
    assert_numbered_from_zero(values(result_df, "shard", "seq"))


@pytest.mark.parametrize(
    "query, statement, clock",
    [
        (
            live.hold_release_wall_clock,
            live.WALL_CLOCK_RELEASES_SQL,
            "seq != release_seq, unix_millis(out_ts)",
        ),
        (
            live.live_topic_relay,
            live.LIVE_TOPIC_RECORDS_SQL,
            "direct_ts IS NULL, unix_millis(replay_ts)",
        ),
        (live.live_drop_gate, live.LIVE_PASSED_RECORDS_SQL, "true, processed_ms"),
        (
            live.live_buffer_gate,
            live.LIVE_ROUTES_SQL,
            "route != 'buffered', processed_ms",
        ),
    ],
    ids=["gate", "relay", "drop", "buffer"],
)
def test_live_gate_uses_per_run_flag_and_processing_time(
    spark, folder, query, statement, clock
):
    start_ms = time.time_ns() // 10**6
    result_df = query(spark, folder)
    assert_matches_sql(
        result_df.select(fetch_columns(statement, folder)), statement, folder
    )
    timestamps = result_df.selectExpr(*clock.split(", ")).distinct().collect()
    assert all(
        start_ms <= millis <= time.time() * 1000
        for is_wall_clock, millis in timestamps
        if is_wall_clock
    )


def test_forecast_holdout_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, folder
):
    hour_expr = f"floor((epoch(ts) - epoch(TIMESTAMPTZ '{traffic.FORECAST_START}')) / 3600)::BIGINT"
    counts = Counter(
        fetch_rows(
            f"SELECT shard, {hour_expr} FROM (SELECT DISTINCT * FROM txn_log)", folder
        )
    )
    rows = collect_dicts(traffic.traffic_forecast(spark, folder))
    forecast_error = 0
    baseline_error = 0
    assert len(rows) == 48 * len({shard for shard, _ in counts})
    for row in rows:
        shard = row["shard"]
        hours_ahead = (row["hour_start"] - traffic.FORECAST_START) // timedelta(hours=1)
        assert row["actual"] == counts[shard, hours_ahead]
        assert row["predicted"] >= 0
        hourly_mean = (
            sum(counts[shard, hours_ahead % 24 - 24 * lag] for lag in range(1, 13)) / 12
        )
        forecast_error += abs(row["predicted"] - row["actual"])
        baseline_error += abs(hourly_mean - row["actual"])
    assert forecast_error <= 1.1 * baseline_error


def test_forecast_ignores_data_after_cutoff(spark, sample_data):
    log_df = Inputs(spark, sample_data / "sf0.001").read("txn_log")
    cutoff = traffic.FORECAST_START
    full, truncated = (
        values(traffic_forecast(df, cutoff), "shard", "hour_start", "predicted")
        for df in (log_df, log_df.where(col("ts") < cutoff))
    )
    assert [row[2] for row in full] == pytest.approx([row[2] for row in truncated])


def test_forecast_uses_full_history_but_ignores_outlier_timestamps(spark):
    def get_mean_prediction(initial_hourly_count: int, *outliers: dict) -> float:
        rows = [
            record(3600 * hour + i)
            for hour in range(-30 * 24, 0)
            for i in range(initial_hourly_count if hour < -20 * 24 else 2)
        ]
        forecast_df = traffic_forecast(
            transactions(spark, *rows, *outliers), START, hours=7 * 24
        )
        return forecast_df.agg(avg("predicted")).first()[0]

    assert get_mean_prediction(2, record(-(10**9))) == pytest.approx(2, rel=0.01)
    assert get_mean_prediction(8) > 2.3
