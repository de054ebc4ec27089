"""Process backlogs from a key-value store's changelog of packed lists and from its list dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, size, struct, when

from sluice.functions import packing
from sluice.operators.joins import latest_per_key
from sluice.operators.records import drop_null_payloads
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import latest, position, previous, running_sum, upcoming
from sluice.plans.scratch import materialize

LIST_KEY = ["shard", "account"]


def get_stored_items(changelog: DataFrame) -> DataFrame:
    """Explode the latest version of each list into one row per payload, with its ``item_pos``."""
    items = posexplode(packing.unpack(col("packed"))).alias("index", "payload")
    item_pos = (col("index") + 1).cast("bigint").alias("item_pos")
    latest_lists = latest_per_key(
        changelog.select(*LIST_KEY, "seq", "packed"), LIST_KEY
    )
    return latest_lists.select(*LIST_KEY, items).select(*LIST_KEY, item_pos, "payload")


def append_items(backlog: DataFrame, buffer: DataFrame) -> DataFrame:
    """Append buffered records to their account's list, skipping those already present.

    ``backlog`` has one row per item, with its originating ``buffer_seq`` or null.
    ``outcome`` indicates whether each list was ``kept``, ``inserted`` or ``updated``.
    """
    columns = [*LIST_KEY, "payload", "buffer_seq"]
    join_keys = ["shard", "buffer_seq"]
    new_items = materialize(
        drop_null_payloads(buffer)
        .withColumnRenamed("seq", "buffer_seq")
        .join(backlog.select(*join_keys), join_keys, "left_anti")
        .select(*columns, lit(True).alias("is_new"), col("buffer_seq").alias("rank"))
    )
    existing_items = backlog.select(
        *columns, lit(False).alias("is_new"), col("item_pos").alias("rank")
    )
    is_buffered = col("buffer_seq").isNotNull()
    merged = (
        order_within_groups(
            existing_items.unionByName(new_items), LIST_KEY, ["is_new", "rank"]
        )
        .distinct()
        .scan(
            item_pos=position(),
            any_stored=latest(when(~is_buffered, True)),
            any_buffered=upcoming(when(is_buffered, True)),
        )
    )
    outcome = (
        when(col("any_buffered").isNull(), "kept")
        .when(col("any_stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return merged.rows.select(
        *LIST_KEY, "item_pos", "payload", "buffer_seq", outcome.alias("outcome")
    )


def diff_list_versions(changelog: DataFrame) -> DataFrame:
    """Compare each list version with the previous one, returning the change kind and added items."""
    versions = order_within_groups(changelog, LIST_KEY, ["seq"]).distinct()
    unpacked = versions.scan(before=previous(struct("packed"))).rows.withColumns(
        {
            "new": packing.unpack(col("packed")),
            "old": packing.unpack(col("before.packed")),
        }
    )
    new = col("new")
    old = col("old")
    kind = col("change_kind")
    change_kind = (
        when(col("packed").isNull(), "delete")
        .when(col("before.packed").isNull(), "create")
        .when(new == old, "same")
        .when(F.slice(new, 1, size(old)) == old, "append")
        .otherwise("rewrite")
    )
    prefix_length = when(kind.isin("same", "append"), size(old)).otherwise(0)
    return unpacked.withColumn("change_kind", change_kind).select(
        "shard",
        "seq",
        "account",
        "change_kind",
        size(new).cast("bigint").alias("item_count"),
        F.slice(new, prefix_length + 1, size(new)).alias("added"),
    )


def pack_dumps(dumps: DataFrame) -> DataFrame:
    """Serialize each dumped list to the packed format and count its non-null items."""
    payloads = col("payloads")
    return dumps.select(
        "entry_id",
        *LIST_KEY,
        packing.pack(payloads).alias("packed"),
        size(packing.non_null_items(payloads)).cast("bigint").alias("item_count"),
    )


def drain_dumps(dumps: DataFrame) -> DataFrame:
    """Explode dumps into one row per payload, numbered per shard by account, entry and list index.

    Entries are ranked before the explode to avoid sorting individual items.
    """
    entries = dumps.withColumn("payloads", packing.non_null_items(col("payloads")))
    item_count = size("payloads")
    ranked = order_within_groups(entries, ["shard"], ["account", "entry_id"], dumps)
    items = ranked.scan(through=running_sum(item_count)).rows.select(
        "entry_id",
        *LIST_KEY,
        (col("through") - item_count).alias("offset"),
        posexplode("payloads").alias("index", "payload"),
    )
    emit_pos = (col("offset") + col("index") + 1).alias("emit_pos")
    return items.select("shard", emit_pos, "account", "entry_id", "payload")
