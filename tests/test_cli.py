"""End-to-end CLI tests, from publishing payments to gating them."""

import shutil

import pytest

from sluice.cli import main
from sluice.sources import schemas
from sluice.sources.tables import load
from sluice.streaming.gate import GateJob
from tests.feeds import append_to_log, publish_flag_updates, send
from tests.support import record, at_second, update, values


def run(command: str) -> None:
    main(command.split())


def test_payments_are_published_held_and_released(spark, at, tmp_path):
    def process_payment(payment_id: int) -> None:
        payment = {
            "payment_id": payment_id,
            "account_no": 7,
            "amount": payment_id,
            "ts": at_second(payment_id),
        }
        append_to_log([payment], schemas.PAYMENTS, at.input)
        run(f"batch publish-payments --input {at.input} --output {tmp_path}/published")
        run(
            f"stream ingest --input {tmp_path}/published/log --output {tmp_path}/landed"
            f" --state {tmp_path}/ingest"
        )
        run(
            f"stream gate --input {tmp_path}/landed/transactions --control {tmp_path}/flags"
            f" --output {at.output} --state {at.state} --policy per_key --rule ignore_case"
        )

    run(
        f"batch publish-flag --control {tmp_path}/flags --flag active --ts 2025-03-03T00:00:00"
    )
    process_payment(1)
    assert load(spark, at.output).isEmpty()

    run(f"batch publish-flag --control {tmp_path}/flags --ts 2025-03-03T01:00:02+01:00")
    process_payment(2)
    expected = [(1, '{"amount":"1.00"}'), (2, '{"amount":"2.00"}')]
    assert values(load(spark, at.output), "emit_pos", "payload") == expected
    assert values(load(spark, f"{tmp_path}/flags"), "seq", "flag") == [
        (0, "active"),
        (1, None),
    ]


def test_buffer_gate_output_is_published_to_topic(spark, at, tmp_path):
    publish_flag_updates(at, update(0, "ACTIVE"), update(2, "INACTIVE"))
    send(at, record(1), record(3))
    run(
        f"stream buffer-gate --input {at.input} --control {at.control} --output {at.output}"
        f" --state {at.state} --finish"
    )
    run(
        f"stream send --input {at.output} --output {tmp_path}/sent --state {tmp_path}/sending"
        " --value out_value --order seq --topics in,flags,out"
    )
    assert values(load(spark, f"{tmp_path}/sent"), "topic", "seq", "value_bytes") == [
        ("out", 0, b"P | processed at 1740960001000"),
        ("out", 1, b"P | processed at 1740960003000"),
    ]


def test_gate_resumes_after_outdated_state_is_deleted(spark, at, capsys):
    publish_flag_updates(at, update(0, "ACTIVE"), update(5, "INACTIVE"))
    for records in ([record(1, shard=1)], [record(2)], [record(6)], [record(7)]):
        send(at, *records)
        GateJob(spark, at).catch_up()

    run(f"outdated {at.state}")
    outdated_paths = capsys.readouterr().out.split()
    assert {path[-1] for path in outdated_paths if "/backlog/records/" in path} == {
        "1",
        "2",
    }
    for path in outdated_paths:
        shutil.rmtree(path.removeprefix("file:"))

    send(at, record(8, shard=1))
    job = GateJob(spark, at).catch_up()
    assert (
        values(job.output.read(), "seq")
        == values(job.audit.read(), "seq")
        == [1, 2, 6, 7, 8]
    )


def test_query_result_is_printed_or_written_to_parquet(
    spark, sample_data, tmp_path, capsys
):
    command = f"query shard_skew_report --data {sample_data}/sf0.001"
    run(command)
    assert "busiest_account" in capsys.readouterr().out
    run(f"{command} --output {tmp_path}/report")
    assert sum(
        values(spark.read.parquet(f"{tmp_path}/report"), "load_share")
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("stream gate --input a --output b --state c", "required: --control"),
        (
            "batch gate --input a --control b --output c --policy x",
            "choose one of level",
        ),
        (
            "stream tap --input a --output b --state c --every 1 --finish",
            "not allowed with",
        ),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err
