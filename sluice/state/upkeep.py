"""Find obsolete data from earlier runs. Deleting it is left to the operator."""

from pyspark.sql import SparkSession

from sluice.sources.files import Folder
from sluice.sources.tables import OVERWRITE_MARKER, Table
from sluice.state.backlog import INDEX, RECORDS, get_referenced_batches

_MAX_TABLE_DEPTH = 6


def find_obsolete_batches(spark: SparkSession, root_path: str) -> list[str]:
    """List the batch directories under a stopped job's state or output that no later run will read.

    Each table retains its current version, plus the previous one for retries. Append-only logs,
    such as the output and audit tables, are never listed.
    """
    markers = [
        marker
        for depth in range(_MAX_TABLE_DEPTH)
        for marker in Folder(spark, root_path).glob(
            f"{'*/' * depth}batch=*/{OVERWRITE_MARKER}"
        )
    ]
    obsolete_paths = []
    for path in sorted({marker.rpartition("/batch=")[0] for marker in markers}):
        table = Table(spark, path, "held_in bigint")
        latest_id = table.next_batch() - 1
        retained_ids = {*table.live_batches(before=latest_id), latest_id}
        obsolete_paths += _batch_paths_except(table, retained_ids)
        if path.endswith(f"/{INDEX}"):
            records = Table(spark, path.removesuffix(INDEX) + RECORDS)
            obsolete_paths += _batch_paths_except(
                records,
                {*get_referenced_batches(table.read_batches(retained_ids)), latest_id},
            )
    return obsolete_paths


def _batch_paths_except(table: Table, retained_ids: set[int]) -> list[str]:
    return [
        table.batch_path(batch_id)
        for batch_id in table.batches()
        if batch_id not in retained_ids
    ]
