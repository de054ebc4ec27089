"""Queries over the changelogs and dumps of key-value backlog stores."""

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs import stores
from sluice.operators.stores import diff_list_versions
from sluice.plans.scratch import create_scratch_folder
from sluice.queries import shared_sql as sql
from sluice.queries.inputs import Inputs
from sluice.reports.stores import find_packing_corruption, write_amplification


def table_latest_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the changelog to the latest value per key, dropping deleted keys."""
    source_path = Inputs(spark, sf_dir).path("store_changelog")
    return stores.compact_changelog(spark, source_path, create_scratch_folder(spark))


TABLE_LATEST_BY_KEY_SQL = """
SELECT DISTINCT shard, account, seq, ts, packed FROM store_changelog
QUALIFY seq = max(seq) OVER (PARTITION BY shard, account) AND packed IS NOT NULL
"""


def backlog_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the store's final state from its changelog, with one row per payload."""
    source_path = Inputs(spark, sf_dir).path("store_changelog")
    return stores.import_backlog(spark, source_path, create_scratch_folder(spark)).drop(
        "buffer_seq", "outcome"
    )


BACKLOG_IMPORT_SQL = f"WITH {sql.STORED_ITEMS} FROM stored"


def backlog_append_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert buffered records into the stored backlog by appending to each account's list."""
    inputs = Inputs(spark, sf_dir)
    backlog_path = create_scratch_folder(spark)
    stores.import_backlog(spark, inputs.path("store_changelog"), backlog_path)
    return stores.append_to_backlog(spark, inputs.path("buffer_log"), backlog_path)


BACKLOG_APPEND_UPSERT_SQL = f"""
WITH {sql.STORED_ITEMS},
items AS (
    FROM stored
    UNION ALL BY NAME
    SELECT DISTINCT shard, account, payload, seq FROM buffer_log WHERE payload IS NOT NULL
)
SELECT shard, account,
    row_number() OVER (PARTITION BY shard, account ORDER BY seq NULLS FIRST, item_pos) AS item_pos,
    payload, seq AS buffer_seq,
    CASE count(seq) OVER list WHEN 0 THEN 'kept' WHEN count(*) OVER list THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM items WINDOW list AS (PARTITION BY shard, account)
"""


def backlog_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the dumped lists in the packed format."""
    source_path = Inputs(spark, sf_dir).path("backlog_dumps")
    return stores.export_backlog(spark, source_path, create_scratch_folder(spark))


BACKLOG_EXPORT_SQL = """
SELECT entry_id, shard, account,
    CASE WHEN payloads IS NOT NULL THEN coalesce(list_aggregate(payloads, 'string_agg', ';;'), '')
        END AS packed,
    coalesce(list_count(payloads), 0) AS item_count
FROM backlog_dumps
"""


def backlog_drain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the dumped backlog, returning each payload with its account and emit position."""
    locations = Inputs(spark, sf_dir).locations("backlog_dumps")
    return stores.drain_backlog(
        spark, locations.input, locations.output, locations.state
    )


BACKLOG_DRAIN_SQL = """
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY account, entry_id, place) AS emit_pos,
    account, entry_id, payload
FROM (
    SELECT * EXCLUDE (payloads), unnest(payloads) AS payload,
        generate_subscripts(payloads, 1) AS place
    FROM backlog_dumps
)
WHERE payload IS NOT NULL
"""


def changelog_to_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff consecutive versions of each list to produce change events."""
    return diff_list_versions(Inputs(spark, sf_dir).read("store_changelog"))


CHANGELOG_TO_EVENTS_SQL = f"""
WITH {sql.STORE_VERSIONS},
steps AS (
    SELECT *, lag(packed) OVER history AS packed_before, lag(items) OVER history AS items_before
    FROM versions WINDOW history AS (PARTITION BY shard, account ORDER BY seq)
)
SELECT shard, seq, account,
    CASE WHEN packed IS NULL THEN 'delete' WHEN packed_before IS NULL THEN 'create'
        WHEN items = items_before THEN 'same'
        WHEN items[:len(items_before)] = items_before THEN 'append' ELSE 'rewrite'
    END AS change_kind,
    len(items) AS item_count,
    CASE change_kind WHEN 'append' THEN items[len(items_before) + 1:] WHEN 'same' THEN []
        ELSE items END AS added
FROM steps
"""


def changelog_write_amplification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each account's peak value size and write amplification from full-list rewrites."""
    return write_amplification(Inputs(spark, sf_dir).read("store_changelog"))


CHANGELOG_WRITE_AMPLIFICATION_SQL = """
SELECT shard, account, count(packed) AS writes, count(*) - count(packed) AS deletes,
    sum(size)::BIGINT AS written_bytes, max(size) AS peak_bytes, arg_max(size, seq) AS live_bytes,
    sum(size) / nullif(max(size), 0) AS amplification
FROM (SELECT DISTINCT *, coalesce(strlen(packed), 0) AS size FROM store_changelog)
GROUP BY shard, account
"""


def packing_damage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dumped lists that packing would corrupt by splitting, shifting or losing payloads."""
    return find_packing_corruption(Inputs(spark, sf_dir).read("backlog_dumps"))


PACKING_DAMAGE_AUDIT_SQL = f"""
WITH lists AS (
    SELECT entry_id, account, coalesce([p FOR p IN payloads IF p IS NOT NULL], []) AS original,
        coalesce(string_split(list_aggregate(payloads, 'string_agg', ';;'), ';;'), []) AS parts
    FROM backlog_dumps
),
trips AS (
    SELECT *, {sql.TRIMMED_PARTS} AS back
    FROM lists
)
SELECT entry_id, account, len(original) AS items_before, len(back) AS items_after,
    list_min([i FOR i IN range(1, len(original) + len(back) + 1)
        IF original[i] IS DISTINCT FROM back[i]]) AS first_changed
FROM trips WHERE original <> back
"""
