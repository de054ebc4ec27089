"""Tests that the cost of a batch scales with its size, not with the accumulated state."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq

from sluice.jobs import logs
from sluice.operators.gate import PER_KEY
from sluice.operators.resends import find_resends
from sluice.operators.sequencing import split_into_loads
from sluice.plans.scratch import materialize
from sluice.sources import schemas
from sluice.sources.files import Folder
from sluice.sources.tables import load
from sluice.streaming.gate import GateJob
from sluice.streaming.ingest import TapJob
from sluice.streaming.keyed import BundlingLogic, KeyedStateJob
from sluice.streaming.pairs import IntervalJoinJob
from tests.feeds import append_to_log, publish_flag_updates, send
from tests.support import (
    get_physical_plan,
    record,
    at_second,
    transactions,
    update,
    values,
)

NUM_ACCOUNTS = 5000


def count_rows_written(folder: Path, run: Callable[[], object]) -> int:
    existing_files = {*folder.rglob("part-*.parquet")}
    run()
    return sum(
        pq.read_metadata(path).num_rows
        for path in {*folder.rglob("part-*.parquet")} - existing_files
    )


def make_one_record_per_account(count: int, first_seq: int = 0) -> list[dict]:
    return [record(first_seq + i, f"account-{i}") for i in range(count)]


def test_small_batch_does_not_rewrite_large_backlog(spark, at, tmp_path):
    publish_flag_updates(at, update(0, "ACTIVE"), update(NUM_ACCOUNTS + 5, "INACTIVE"))
    send(at, *make_one_record_per_account(NUM_ACCOUNTS))
    job = GateJob(spark, at, PER_KEY).catch_up()
    for first_seq, released_count in ((NUM_ACCOUNTS, 10), (NUM_ACCOUNTS + 10, 30)):
        send(at, *make_one_record_per_account(10, first_seq))
        assert count_rows_written(tmp_path, job.catch_up) < 100
        assert job.output.read().count() == released_count
    assert values(job.held(), "seq") == [*range(10, NUM_ACCOUNTS)]


def test_keyed_state_is_written_only_for_accounts_in_batch(spark, at, tmp_path):
    send(at, *make_one_record_per_account(NUM_ACCOUNTS))
    job = KeyedStateJob(spark, at, BundlingLogic(2)).catch_up()
    send(at, *make_one_record_per_account(10, NUM_ACCOUNTS))
    assert count_rows_written(tmp_path, job.catch_up) < 100
    assert (job.output.read().count(), job.states.read().count()) == (20, NUM_ACCOUNTS)


def test_interval_join_does_not_rewrite_buffered_records(spark, at, tmp_path):
    send(at, *make_one_record_per_account(NUM_ACCOUNTS))
    job = IntervalJoinJob(spark, at).catch_up()
    send(at, *make_one_record_per_account(10, NUM_ACCOUNTS))
    append_to_log(
        [record(20, "account-7", flag="F")], schemas.ACCOUNT_FLAGS, at.control
    )
    assert count_rows_written(tmp_path, job.catch_up) < 100
    assert values(job.output.read(), "seq", "flag_seq") == [(7, 20)]


def test_materialized_files_are_deleted_after_each_batch(spark, at):
    files = []

    class MaterializingJob(TapJob):
        def step(self, batch_df, batch_id):
            assert not any(Folder(spark, file).exists() for file in files)
            files.extend(materialize(batch_df).inputFiles())

    send(at, record(1), record(2))
    MaterializingJob(spark, at).catch_up(max_rows=1)
    assert len(files) == 2 and not Folder(spark, files[1]).exists()


def test_gate_skips_staging_for_small_batch_counts(spark, at):
    staged_files = []

    class SpyGateJob(GateJob):
        def step(self, batch_df, batch_id):
            staged_files.extend(Path(at.state, "steps").rglob("*.parquet"))
            super().step(batch_df, batch_id)

    send(at, *map(record, [-9, -7, -5, -3, 0, 4]))
    output = SpyGateJob(spark, at).catch_up(max_rows=2).output
    emitted = values(output.read_batches(output.batches()), "seq", "batch")
    assert emitted == [(-9, 0), (-7, 0), (-5, 1), (-3, 1), (0, 1), (4, 2)]
    assert staged_files == []


def test_resend_detection_scans_only_candidate_duplicates(
    spark, at, split_everything, monkeypatch
):
    scanned_seqs = []

    def find_resends_spy(df):
        scanned_seqs.extend(values(df, "seq"))
        return find_resends(df)

    monkeypatch.setattr(logs, "find_resends", find_resends_spy)
    duplicates = [
        *map(record, [0, 60, 61, 122, 300, 300]),
        record(400, None),
        record(401, None),
    ]
    send(
        at,
        *duplicates,
        record(1, shard=1),
        record(2, payload=None),
        *make_one_record_per_account(100, 500),
    )
    assert values(logs.suppress_resends(spark, at.input, at.output), "seq") == [60, 401]
    cleaned_seqs = values(load(spark, f"{at.output}/cleaned"), "seq")
    assert cleaned_seqs == [0, 1, 61, 122, 300, 400, *range(500, 600)]
    assert scanned_seqs == [0, 60, 61, 300, 300, 400, 401]


def test_spark_job_count_does_not_grow_with_resend_chain_length(spark):
    def count_spark_jobs(repeats: int) -> int:
        job_group = f"repeats-{repeats}"
        sc = spark.sparkContext
        log_df = transactions(spark, *map(record, range(0, 40 * repeats, 40)))
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            resends = values(find_resends(log_df), "seq", "accepted_seq")
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert resends == [(seq, seq - 40) for seq in range(40, 40 * repeats, 80)]
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs(200) <= count_spark_jobs(4)


def test_load_bounds_are_pushed_down_to_scan(spark, at):
    send(
        at,
        *(
            record(seq + 9 * n, shard=n, ts=at_second(seq))
            for seq in range(4)
            for n in range(40)
        ),
    )
    for num_shards in (2, 40):
        log_df = spark.read.parquet(at.input).where(f"shard < {num_shards}")
        loads = split_into_loads(log_df, [at_second(1), at_second(3), at_second(9)])
        expected_times = [
            [at_second(0)],
            [at_second(1), at_second(2)],
            [at_second(3)],
            [],
        ]
        assert [values(df, "ts") for df in loads] == [
            sorted(times * num_shards) for times in expected_times
        ]
    single_shard_df = split_into_loads(log_df.where("shard = 1"), [at_second(1)])[
        1
    ].select("seq")
    assert "Join" not in get_physical_plan(single_shard_df)
    scan = single_shard_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "GreaterThanOrEqual(seq,10)" in scan.metadata().apply("PushedFilters")
