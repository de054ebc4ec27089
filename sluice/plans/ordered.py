"""Window functions for groups that are too large for one task.

A log has only a few shards regardless of its size, and one account can hold a third of its rows,
so ``Window.partitionBy("shard")`` or ``("account")`` does not scale. ``Ordered`` produces the same
results by range-partitioning such groups on their sort key:

1. Sampling detects the hot groups, which are split into blocks. Other groups are not split.
2. A regular window runs over each block, and each block is also aggregated to one summary row.
3. The same window over the summaries gives each block the contribution of the rest of its group.

Without hot groups, this reduces to a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    length,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from sluice.plans.joins import join_matching
from sluice.plans.sampling import TableStats, compute_table_stats
from sluice.plans.scans import Scan
from sluice.plans.scratch import materialize
from sluice.plans.search import to_lossless_json, with_rank

# A single bigint sort key, such as seq, is split by value: at most 2^16 distinct keys per block.
_BLOCK_BITS = 16

# Other sort keys are split at sampled boundaries, which are embedded in the plan and must be short.
_MAX_BOUNDARY_LENGTH = 1024


@dataclass(frozen=True)
class _PartitionLayout:
    """Partitioning and sort order of the groups. Without ``sizing``, partitions by key only."""

    by: list[str]
    on: list[str]
    sizing: TableStats | None = None
    is_hot: Column | None = None
    has_hot_copies: bool = False

    @property
    def block(self) -> str:
        """Name of the column that numbers a hot group's blocks in sort order (null otherwise)."""
        return f"_block_of_{self.on[-1]}"

    @property
    def slot(self) -> str:
        """Name of the partition ID column. As the leading sort key, it also speeds up sorting."""
        return f"_slot_of_{self.on[-1]}"

    @property
    def partition(self) -> list[str]:
        return [self.slot, self.block, *self.by] if self.sizing else self.by

    def shuffle(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.sizing.tasks, self.slot)

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.on)


@dataclass(frozen=True)
class Ordered:
    """Rows sorted within groups. Chained operations share one shuffle and one sort."""

    _layout: _PartitionLayout
    _rows: DataFrame
    _unshuffled: DataFrame | None = None
    _lost_copies: bool = False

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(self._layout.slot, self._layout.block)

    def distinct(self) -> "Ordered":
        """Deduplicate rows by group and sort key. Must be the first operation.

        Rows that share these keys must be exact duplicates. If the sample showed heavily
        duplicated records, deduplication happens before the shuffle.
        """
        layout = self._layout
        window = self._layout.window()
        if layout.has_hot_copies:
            df = layout.shuffle(
                self._unshuffled.dropDuplicates([*layout.partition, *layout.on])
            )
        else:
            matches_prev = [
                lag(name).over(window).eqNullSafe(col(name)) for name in layout.on
            ]
            marked = self._rows.withColumn("_copy", reduce(and_, matches_prev))
            df = marked.where("NOT _copy").drop("_copy")
        return replace(self, _rows=df, _lost_copies=True)

    def thinned(self) -> "Ordered":
        """Deduplicate only if duplicates would cause skew, so some may remain. Must come first."""
        return self.distinct() if self._layout.has_hot_copies else self

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows seen by subsequent operations."""
        return Ordered(self._layout, self._rows.where(condition))

    def scan(self, **scans: Scan) -> "Ordered":
        """Add columns computed from earlier or later rows of the group. Tie order is undefined."""
        input_cols = {}
        block_results = {}
        window = self._layout.window()
        for name, scan in scans.items():
            input_col = f"_own_{name}"
            others = scan.fold.others(input_col, window)
            input_cols[input_col] = scan.value
            block_results[name] = (
                scan.fold.combine(col(input_col), others)
                if scan.includes_row
                else others
            )
        df = (
            self._rows.withColumns(input_cols)
            .withColumns(block_results)
            .drop(*input_cols)
        )
        if self._layout.is_hot is not None:
            df = self._with_other_blocks(df, scans)
        for name, scan in scans.items():
            if scan.default is not None:
                df = df.withColumn(name, coalesce(name, scan.default))
        return Ordered(self._layout, df)

    def _with_other_blocks(
        self, scanned: DataFrame, scans: dict[str, Scan]
    ) -> DataFrame:
        layout = self._layout
        carry_scans, totals = {}, {}
        for name, scan in scans.items():
            carry_scans[f"_rest_{name}"] = Scan(
                col(name), scan.fold, includes_row=False
            )
            totals[name] = scan.fold.combine(col(name), col(f"_rest_{name}"))
        carry_df = (
            self._summaries(scans)
            .scan(**carry_scans)
            .rows.select(*layout.partition, *carry_scans)
        )
        # Both sides are co-partitioned, so this join does not shuffle or sort the rows again.
        build_side = layout.shuffle(carry_df).hint("shuffle_hash")
        joined = join_matching(
            scanned, build_side, layout.by, "left", [layout.slot, layout.block]
        )
        return joined.withColumns(totals).drop(*carry_scans)

    def _summaries(self, scans: dict[str, Scan]) -> "Ordered":
        """Aggregate each block of a hot group to one row, ordered by block."""
        layout = self._layout
        sort_key = struct(*layout.on) if len(layout.on) > 1 else col(layout.on[0])
        # Summaries can skip the shuffle and sort unless they depend on an earlier operation.
        overcounts = self._lost_copies and any(
            scan.fold.counts_copies for scan in scans.values()
        )
        df = self._rows if self._unshuffled is None or overcounts else self._unshuffled
        aggs = [
            scan.fold.summary(scan.value, sort_key).alias(name)
            for name, scan in scans.items()
        ]
        summaries = df.where(layout.is_hot).groupBy(*layout.partition).agg(*aggs)
        if layout.sizing.fits_one_task:
            return Ordered(_PartitionLayout(layout.by, [layout.block]), summaries)
        return order_within_groups(materialize(summaries), layout.by, [layout.block])


def order_within_groups(
    df: DataFrame, by: Sequence[str], on: Sequence[str], source: DataFrame | None = None
) -> Ordered:
    """Group rows by the ``by`` columns and sort each group by ``on``, ascending with nulls first.

    The last ``on`` column must not be null. Rows of hot groups are read twice, so ``materialize``
    ``df`` if it is expensive to compute. ``source`` is the stored table that ``df`` derives from
    and must have at least as many rows. It is counted instead of ``df``, and also sampled if it
    has the required columns.
    """
    layout = _PartitionLayout(list(by), list(on))
    source = df if source is None else source
    stats = compute_table_stats(source)
    if stats.tasks == 1:
        return Ordered(layout, df)

    group_hash = xxhash64(lit(0), *by)
    sort_key = struct(group_hash.alias("_group"), *on)
    samples = _sample_sort_keys(
        source if {*by, *on} <= {*source.columns} else df, sort_key, stats
    )
    hot_groups = stats.hot(sample.group for sample in samples)
    is_hot = group_hash.isin(*hot_groups) if hot_groups else None
    has_duplicate_skew = len(samples) - len(set(samples)) >= stats.hot_samples
    layout = replace(
        layout, sizing=stats, is_hot=is_hot, has_hot_copies=has_duplicate_skew
    )

    block = col(layout.block)
    partition_id = F.hash(*by, block)
    if not hot_groups:
        df = df.withColumn(layout.block, lit(None).cast("int"))
    elif [df.schema[name].dataType for name in on] == [LongType()]:
        df = df.withColumn(layout.block, when(is_hot, shiftright(on[0], _BLOCK_BITS)))
    else:
        sampled_keys = [
            row.place for row in samples if row.group in hot_groups and row.place
        ]
        boundaries = sampled_keys[stats.hot_samples :: stats.hot_samples]
        ranked = with_rank(df, layout.block, when(is_hot, sort_key), boundaries)
        df = ranked.withColumn(layout.block, when(is_hot, block))
        # These blocks are few and large, so assign them round-robin rather than by hash.
        partition_id = shiftright(group_hash, 34).cast("int") + coalesce(block, lit(0))
    unshuffled = df.withColumn(layout.slot, partition_id)
    return Ordered(layout, layout.shuffle(unshuffled), unshuffled)


def drop_duplicate_rows(table: DataFrame) -> DataFrame:
    """Deduplicate a stored table that has few duplicates, with the same result as ``distinct()``.

    ``distinct()`` would put nearly every row in a hash table twice, before and after its shuffle.
    """
    if compute_table_stats(table).tasks == 1:
        return table.distinct()
    grouped = order_within_groups(
        table.withColumn("_present", lit(True)), table.columns, ["_present"]
    )
    return grouped.distinct().rows.drop("_present")


def _sample_sort_keys(df: DataFrame, sort_key: Column, stats: TableStats) -> list[Row]:
    """Collect a sorted sample of ``group`` (hash) and ``place`` (JSON key, null if too long)."""
    key_json = to_lossless_json(col("place"))
    return (
        stats.sample(df)
        .select(sort_key.alias("place"))
        .orderBy("place")
        .limit(2 * stats.samples)
        .select(
            col("place._group").alias("group"),
            when(length(key_json) <= _MAX_BOUNDARY_LENGTH, key_json).alias("place"),
        )
        .collect()
    )
