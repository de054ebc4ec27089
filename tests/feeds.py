"""Helpers for feeding logs to jobs in batches and injecting crashes mid-run."""

import os
import random
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from sluice.sources import schemas
from sluice.sources.files import Folder
from sluice.streaming.job import Locations
from tests.support import write_log

Parts = list[list[dict]]

_CRASH_MESSAGE = "made-up crash"
_crashing_folders: set[str] = set()


def create_locations(root: Path) -> Locations:
    """Create job locations with empty input and control directories."""
    for name in ("input", "control"):
        (root / name).mkdir()
    return Locations(
        **{name: str(root / name) for name in ("input", "control", "output", "state")}
    )


def append_to_log(rows: list[dict], schema: str, log_dir: str) -> None:
    """Write rows as the newest file in a log directory."""
    file_index = len(os.listdir(log_dir))
    path = write_log(rows, schema, Path(log_dir, f"_{file_index}"))
    os.utime(path, (file_index + 1, file_index + 1))
    os.rename(path, Path(log_dir, f"{file_index}.parquet"))


def send(locations: Locations, *records: dict) -> None:
    append_to_log(list(records), schemas.TRANSACTIONS, locations.input)


def publish_flag_updates(locations: Locations, *updates: dict) -> None:
    append_to_log(list(updates), schemas.CONTROL, locations.control)


def in_any_order(logs: Parts, parts: int) -> list[Parts]:
    """Split each log into batches round-robin, without sorting or duplicating rows."""
    return [[log[batch_index::parts] for batch_index in range(parts)] for log in logs]


def in_seq_order(logs: Parts, parts: int) -> list[Parts]:
    """Split each log's shards at random points. Later batches redeliver some earlier rows."""
    rng, result = random.Random(0), []
    for log in logs:
        batches = [[] for _ in range(parts)]
        for shard in _group_by_shard(log):
            weights = [rng.random() for _ in batches]
            batch_indices = rng.choices(range(parts), weights, k=len(shard))
            for row, batch_index in zip(shard, sorted(batch_indices)):
                batches[batch_index].append(row)
                if rng.random() < 0.1:
                    rng.choice(batches[batch_index:]).append(row)
        result.append(batches)
    return result


def in_time_order(logs: Parts, parts: int) -> list[Parts]:
    """Split the logs evenly in combined ``ts`` order; equal timestamps may span batches."""
    rng = random.Random(0)
    keyed_logs = [[((row["ts"], rng.random()), row) for row in log] for log in logs]
    return _split_logs_jointly(keyed_logs, parts)


def in_arrival_order(logs: Parts, parts: int) -> list[Parts]:
    """Split the logs by each shard's running maximum ``ts``; the second log goes first on ties."""
    keyed_logs = [
        [
            ((max_ts, -log_index, row["seq"]), row)
            for shard in _group_by_shard(log)
            for row, max_ts in zip(shard, accumulate((row["ts"] for row in shard), max))
        ]
        for log_index, log in enumerate(logs)
    ]
    return _split_logs_jointly(keyed_logs, parts)


def _group_by_shard(log: list[dict]) -> Parts:
    shards = defaultdict(list)
    for row in sorted(log, key=lambda row: row["seq"]):
        shards[row.get("topic"), row.get("shard")].append(row)
    return list(shards.values())


def _split_logs_jointly(logs: list[list[tuple]], parts: int) -> list[Parts]:
    merged = [
        (key, log_index, row) for log_index, log in enumerate(logs) for key, row in log
    ]
    result = [[[] for _ in range(parts)] for _ in logs]
    for position, (_, log_index, row) in enumerate(
        sorted(merged, key=lambda entry: entry[0])
    ):
        result[log_index][position * parts // len(merged)].append(row)
    return result


def delete_last_commits(state_dir: str) -> None:
    """Simulate a crash just before Spark's checkpoint commit, so the last batch is replayed."""
    for commits_dir in Path(state_dir).rglob("checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@contextmanager
def crashes_enabled() -> Iterator[None]:
    """Patch ``Folder.rename_to`` so that ``run_with_injected_crashes`` takes effect."""
    original_rename = Folder.rename_to

    def rename_and_crash(folder: Folder, target: Folder) -> None:
        original_rename(folder, target)
        if target.path.startswith(tuple(_crashing_folders)):
            raise OSError(_CRASH_MESSAGE)

    with patch.object(Folder, "rename_to", rename_and_crash):
        yield


def run_with_injected_crashes(
    run: Callable[[], object], root_dir: str | Path, at_most: int = 50
) -> int:
    """Retry ``run`` until it succeeds, crashing right after each table commit under ``root_dir``.

    Returns the number of injected crashes, which is capped at ``at_most``.
    """
    prefix = f"{root_dir}/"
    _crashing_folders.add(prefix)
    try:
        for crash_count in range(at_most):
            try:
                run()
                return crash_count
            except (OSError, StreamingQueryException) as error:
                if _CRASH_MESSAGE not in str(error):
                    raise
    finally:
        _crashing_folders.remove(prefix)
    run()
    return at_most
