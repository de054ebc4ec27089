"""Jobs that import, export and transfer backlogs between stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, lit

from sluice.operators import stores
from sluice.operators.joins import compact
from sluice.sources import schemas
from sluice.sources.logs import read_log, read_transactions
from sluice.sources.tables import Table, save

BACKLOG_ITEMS_SCHEMA = (
    "shard bigint, account string, item_pos bigint, payload string, buffer_seq bigint, "
    "outcome string"
)
DRAINED_SCHEMA = (
    "shard bigint, emit_pos bigint, account string, entry_id bigint, payload string"
)


def compact_changelog(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write the latest packed value for each account, overwriting any existing table."""
    changelog = read_log(spark, input, schemas.STORE_CHANGES)
    return save(compact(changelog, stores.LIST_KEY, "packed"), output)


def export_backlog(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Export backlog dumps in the packed format to Parquet, which distinguishes null from empty."""
    return save(
        stores.pack_dumps(read_log(spark, input, schemas.BACKLOG_DUMPS)), output
    )


def import_backlog(spark: SparkSession, input: str, backlog: str) -> DataFrame:
    """Import the latest lists from a store changelog into a backlog table, one row per item."""
    items = stores.get_stored_items(read_log(spark, input, schemas.STORE_CHANGES))
    default_cols = {"buffer_seq": lit(None).cast("bigint"), "outcome": lit("kept")}
    return Table(spark, backlog, BACKLOG_ITEMS_SCHEMA).replace(
        items.withColumns(default_cols)
    )


def append_to_backlog(spark: SparkSession, input: str, backlog: str) -> DataFrame:
    """Append each buffered record to its account's list in a backlog table, at most once."""
    table = Table(spark, backlog, BACKLOG_ITEMS_SCHEMA)
    return table.replace(
        stores.append_items(table.read(), read_transactions(spark, input))
    )


def drain_backlog(
    spark: SparkSession,
    input: str,
    output: str,
    state: str,
    only_shards: Sequence[int] | None = None,
) -> DataFrame:
    """Emit the backlog dumps of all or selected shards, then delete them from a working copy.

    The first run creates the working copy in ``state``; the source dumps are never modified.
    """
    working_copy = Table(spark, state, schemas.BACKLOG_DUMPS)
    if not working_copy.batches():
        working_copy.replace(read_log(spark, input, schemas.BACKLOG_DUMPS))
    batch = working_copy.next_batch()
    entries = working_copy.read()
    is_selected = lit(True) if only_shards is None else col("shard").isin(*only_shards)
    emitted = Table(spark, output, DRAINED_SCHEMA).append(
        stores.drain_dumps(entries.where(is_selected)), batch
    )
    # Delete a non-empty entry only once it is in the stored output, regardless of the shard filter.
    has_items = coalesce(exists("payloads", lambda item: item.isNotNull()), lit(False))
    remaining = entries.where(has_items | ~is_selected)
    working_copy.replace(
        remaining.join(emitted.select("entry_id").distinct(), "entry_id", "anti"), batch
    )
    return emitted
