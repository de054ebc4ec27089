"""Command-line interface. Each command exposes its job's parameters as options."""

import inspect
import json
import signal
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from pkgutil import resolve_name
from threading import Event

from pyspark.sql import SparkSession

from sluice.functions.flags import MATCH_RULES
from sluice.jobs import buffer, gate, logs, screening, stores
from sluice.operators.gate import POLICIES
from sluice.queries.catalog import get_all_queries
from sluice.sources.broker import Broker, Topics
from sluice.state.upkeep import find_obsolete_batches
from sluice.streaming import forwarding, ingest, keyed, monitors, pairs, relay
from sluice.streaming import gate as live
from sluice.streaming.job import Locations

# Spark's default Parquet timestamp type is slower and has no statistics for data skipping.
SESSION_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

STREAMING_JOBS = {
    "gate": live.GateJob,
    "wall-clock-gate": live.WallClockGateJob,
    "arrival-gate": live.ArrivalGateJob,
    "reopening-gate": live.ReopeningGateJob,
    "windowed-gate": pairs.WindowedGateJob,
    "drop-gate": forwarding.DropGateJob,
    "buffer-gate": forwarding.BufferGate,
    "relay": relay.RelayJob,
    "live-relay": relay.LiveRelayJob,
    "ingest": ingest.IngestJob,
    "send": relay.SendJob,
    "consume": relay.ConsumeJob,
    "flag-table": ingest.FlagTableJob,
    "tap": ingest.TapJob,
    "control-totals": ingest.ControlTotalsJob,
    "interval-join": pairs.IntervalJoinJob,
    "keyed": keyed.KeyedStateJob,
    "metrics": monitors.GateMetricsJob,
    "backlog-alerts": monitors.BacklogAlertJob,
    "delivery-timeouts": monitors.DeliveryTimeoutJob,
    "heavy-accounts": monitors.HeavyAccountsJob,
}

BATCH_JOBS = {
    "gate": gate.gate_history,
    "load": gate.gate_load,
    "take-over": gate.take_over,
    "restate": gate.restate_results,
    "publish-flag": logs.publish_flag,
    "publish-payments": logs.publish_payments,
    "read-on": logs.read_on,
    "append": logs.append_to_log,
    "redrive": logs.redrive,
    "suppress-resends": logs.suppress_resends,
    "split": logs.split_log,
    "branch": logs.branch_log,
    "validate": logs.validate_log,
    "screen-and-relay": screening.screen_and_relay,
    "reshard": logs.reshard_log,
    "replay-buffer": buffer.replay_buffer,
    "retry-buffer": buffer.retry_buffer,
    "compact-changelog": stores.compact_changelog,
    "export-backlog": stores.export_backlog,
    "import-backlog": stores.import_backlog,
    "append-to-backlog": stores.append_to_backlog,
    "drain-backlog": stores.drain_backlog,
}


def _make_choice_parser(choices: Mapping[str, object]) -> Callable[[str], object]:
    def parse_choice(name: str) -> object:
        if name not in choices:
            raise ArgumentTypeError(f"choose one of {', '.join(choices)}")
        return choices[name]

    return parse_choice


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _broker(path: str) -> Broker:
    return Broker(json.loads(Path(path).read_text()))


# Maps each job parameter to its argument parser and help text.
_OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "input": (str, "the log to read"),
    "control": (str, "the control log, or the job's second log"),
    "output": (str, "the folder to write to"),
    "state": (str, "the folder in which the job keeps its progress"),
    "backlog": (str, "the backlog table"),
    "changelog": (str, "the change log of the old backlog store"),
    "deliveries": (str, "the log of what was delivered"),
    "existing": (str, "the log whose numbering to continue"),
    "saved_positions": (str, "the log of readers' positions"),
    "reader": (str, "the reader whose positions count"),
    "flag": (str, "the value to publish; leave it out to delete the flag"),
    "flag_key": (str, "the key of the gate's flag in the control log"),
    "ts": (_parse_timestamp, "the ISO time from which the flag counts, by default now"),
    "policy": (
        _make_choice_parser(POLICIES),
        f"what releases held records: {', '.join(POLICIES)}",
    ),
    "rule": (
        _make_choice_parser(MATCH_RULES),
        f"which flags close the gate: {', '.join(MATCH_RULES)}",
    ),
    "clock": (
        _make_choice_parser(forwarding.CLOCKS),
        "the time to judge and stamp by: record or wall",
    ),
    "conditions": (json.loads, "SQL conditions in order, as a JSON list"),
    "load": (int, "the number of this load, from 1"),
    "shards": (int, "the number of shards to write"),
    "only_shards": (
        lambda text: [*map(int, text.split(","))],
        "shard numbers, with commas",
    ),
    "counters": (int, "how many accounts to keep a count for"),
    "grace": (_parse_seconds, "seconds by which the two logs may be out of time order"),
    "tolerance": (
        _parse_seconds,
        "seconds that a transaction and a flag may lie apart",
    ),
    "period": (_parse_seconds, "seconds per counted period"),
    "timeout": (_parse_seconds, "seconds that a delivery may take"),
    "logic": (resolve_name, "the keyed logic to run, as module:name"),
    "broker": (_broker, "a JSON file with the Kafka connector's options"),
    "topics": (
        lambda text: Topics(*text.split(",")),
        "the topics, as input,control,output",
    ),
    "value": (str, "the column to send as each record's value"),
    "order": (
        lambda text: text.split(","),
        "the columns that order a shard, with commas",
    ),
    "every": (
        _parse_seconds,
        "poll at this many seconds until stopped, instead of catching up once",
    ),
    "max_files": (
        int,
        "cut the input into batches of about as many rows as so many files have",
    ),
    "max_rows": (int, "cut the input into batches of about so many rows"),
    "min_batches": (int, "cut the input into at least so many batches"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    run = options.pop("run")
    spark = SparkSession.builder.appName("sluice").getOrCreate()
    for name, value in SESSION_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    run(spark, **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sluice")
    subparsers = parser.add_subparsers(required=True)

    stream_parser = subparsers.add_parser(
        "stream", help="run or resume a streaming job"
    )
    for command, job in _add_subcommands(stream_parser, STREAMING_JOBS):
        command.set_defaults(run=_run_stream, job=job)
        for name in ("input", "control") if job.reads_control else ("input",):
            _add_option(
                command, name, None if job.reads_broker else inspect.Parameter.empty
            )
        _add_option(command, "output")
        _add_option(command, "state")
        _add_option(command, "max_files", default=None)
        _add_option(command, "max_rows", default=None)
        mode_group = command.add_mutually_exclusive_group()
        _add_option(mode_group, "every", default=None)
        mode_group.add_argument(
            "--finish", action="store_true", help="the input has ended for good"
        )

    for command, job in _add_subcommands(
        subparsers.add_parser("batch", help="run a batch job"), BATCH_JOBS
    ):
        command.set_defaults(run=job)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of logs"
    )
    for command, query in _add_subcommands(query_parser, get_all_queries()):
        command.set_defaults(run=_run_query, query=query)
        command.add_argument("--data", required=True, help="the folder of logs")
        command.add_argument(
            "--output", help="a new folder for the result; by default a preview"
        )

    outdated_parser = subparsers.add_parser(
        "outdated", help="list the folders that a stopped job has no use for"
    )
    outdated_parser.set_defaults(run=_list_outdated)
    outdated_parser.add_argument("folder", help="the job's state or output folder")
    return parser


def _add_subcommands(
    parent: ArgumentParser, jobs: Mapping[str, Callable]
) -> list[tuple[ArgumentParser, Callable]]:
    """Add a subcommand for each job, using the job's docstring as help text."""
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    commands = []
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "at", "sf_dir"):
                _add_option(command, parameter.name, parameter.default)
        commands.append((command, job))
    return commands


def _add_option(
    command: ArgumentParser, name: str, default=inspect.Parameter.empty
) -> None:
    parse, help_text = _OPTIONS[name]
    is_required = default is inspect.Parameter.empty
    flag = f"--{name.replace('_', '-')}"
    command.add_argument(
        flag, type=parse, help=help_text, required=is_required, default=default
    )


def _run_stream(
    spark: SparkSession,
    job: Callable,
    every: timedelta | None,
    max_files: int | None,
    max_rows: int | None,
    finish: bool,
    **options,
) -> None:
    paths = {
        name: options.pop(name, None)
        for name in ("input", "control", "output", "state")
    }
    if not (paths["input"] or options.get("broker")):
        raise SystemExit("give either --input or --broker")
    stream = job(spark, Locations(**paths), **options)
    if every is not None:
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        stream.run_until(stop_event, every, max_files, max_rows)
    elif finish:
        stream.finish(max_files, max_rows)
    else:
        stream.catch_up(max_files, max_rows)


def _run_query(
    spark: SparkSession, query: Callable, data: str, output: str | None
) -> None:
    result = query(spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _list_outdated(spark: SparkSession, folder: str) -> None:
    for path in find_obsolete_batches(spark, folder):
        print(path)
