"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Identical shingle sets are deduplicated. Distinct sets are assigned to neighbourhoods (candidate
buckets) such that any two similar sets share at least one (see ``shingles``), and a signature tree
finds the links within each. Tasks emit only spanning links or per-set link counts, never all pairs.

A neighbourhood too large for one task is hash-partitioned into tiles twice, with different seeds,
which connects a large cluster of near-duplicates in linear time. Sets that remain disconnected are
then compared across tile pairs so no link is missed, skipping pairs from the same component.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sluice.llm.arrays import Ragged, combine_chunks
from sluice.llm.blocks import BLOCK_BYTES, Blocks
from sluice.llm.components import find_component_roots
from sluice.llm.frames import look_up, restore, set_aside, shuffle_partitions
from sluice.llm.shingles import assign_neighbourhoods
from sluice.llm.signature_tree import SignatureTree
from sluice.plans.scratch import materialize

# Approximate maximum number of shingles per tile, including a fixed overhead for each set.
TILE_SHINGLES = 500_000
_SET_OVERHEAD = 64

# Lower bound on the tile size when tiles are shrunk to keep all tasks busy.
_SMALL_TILE_SHINGLES = 20_000


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z
    lower-cased; a shorter text forms a single shingle. Documents are linked if their Jaccard
    similarity is at least ``threshold``, and each connected component is identified by its minimum
    ``doc_id``. Shingles are compared by 64-bit hash. Tile and block sizes do not affect the result.
    The threshold must be at least 0.5; below about 0.7, many unrelated sets have to be compared.

    Texts that are null or contain no words have no links. Duplicate rows and rows that share an id
    are treated as separate documents. Rows with a null id are linked normally, but are ignored when
    choosing the component id. Other columns are ignored.
    """
    min_similarity = _validate_similarity_params(shingle_words, threshold)
    blocks = Blocks.store(docs.select("doc_id", "text"), block_bytes)
    sets = assign_neighbourhoods(blocks, shingle_words, min_similarity)
    return _select_component_columns(
        _assign_components(sets, min_similarity, tile_shingles)
    )


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``similarity_components`` plus ``n_links``, the number of other rows each links to.

    A low link count in a large component indicates a text connected through a chain of edits.
    Identical sets are counted without comparison, but every link between distinct sets is verified,
    so a cluster of near-duplicates takes quadratic time, spread over tasks of bounded size.

    Texts that are null or contain no words have no links. Duplicate rows link to each other, and
    ids do not affect the count. Other columns are ignored.
    """
    min_similarity = _validate_similarity_params(shingle_words, threshold)
    blocks = Blocks.store(docs.select("doc_id", "text"), block_bytes)
    sets = assign_neighbourhoods(blocks, shingle_words, min_similarity)
    link_counts = _count_links_per_set(sets, min_similarity, tile_shingles)
    with_counts = look_up(
        _assign_components(sets, min_similarity, tile_shingles),
        link_counts,
        ["set_id"],
        uses="uses",
    )
    return _select_component_columns(
        with_counts, coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one unmodified row per connected component (see ``similarity_components``).

    The row with the lowest ``doc_id`` is kept, with nulls last and ties broken by read order.
    """

    def drop_block_duplicates(
        block_id: int, rows: pa.Table, to_drop: pa.Table
    ) -> pa.Table:
        return rows.filter(~np.isin(np.arange(len(rows)), to_drop["place"].to_numpy()))

    min_similarity = _validate_similarity_params(shingle_words, threshold)
    blocks = Blocks.store(set_aside(docs, "doc_id", "text"), block_bytes)
    members = _assign_components(
        assign_neighbourhoods(blocks, shingle_words, min_similarity),
        min_similarity,
        tile_shingles,
    )
    duplicates = members.where("first.block != block OR first.place != place").select(
        "block", "place"
    )
    return restore(blocks.meet(duplicates, drop_block_duplicates, blocks.schema), docs)


def _validate_similarity_params(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0.5 <= threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be from 0.5 to 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _select_component_columns(members: DataFrame, *extra_columns: Column) -> DataFrame:
    return members.select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
        *extra_columns,
    )


def _assign_components(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return each document with its component's ``first`` row and size (null for singletons)."""
    roots = _find_set_roots(sets, threshold, tile_shingles)
    docs = sets.select("doc_id", "block", "place", "n_shingles", "set_id")

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "block", "place")
    by_set = docs.where("set_id IS NOT NULL").groupBy("set_id")
    distinct_sets = by_set.agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    distinct_sets = materialize(_with_component_labels(distinct_sets, roots))
    components = distinct_sets.groupBy("label").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("members"),
        count("*").alias("sets"),
    )
    components = materialize(components.where("members > 1"))
    set_components = look_up(
        distinct_sets.drop("first"), components, ["label"], "inner", uses="sets"
    )
    return look_up(
        docs,
        materialize(set_components.drop("label", "sets")),
        ["set_id"],
        uses="copies",
    )


def _find_set_roots(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Map each non-root set (``node``) to the minimum set id in its component (``root``)."""
    members = sets.select(
        "set_id",
        "shingles",
        (col("n_shingles") + _SET_OVERHEAD).alias("weight"),
        explode("leaders").alias("leader"),
    )
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    partition_weight = max(
        total_weight // shuffle_partitions(sets.sparkSession), _SMALL_TILE_SHINGLES
    )
    tile_counts = _tile_counts(
        members, ["leader"], min(tile_shingles, partition_weight)
    )
    oversized = materialize(tile_counts.where("tiles > 1"))
    tile_ids = array(_tile_index(seed=1), -1 - _tile_index(seed=2))
    tiled = look_up(members, oversized, ["leader"], uses="uses").withColumn(
        "tile", explode(when(isnull("tiles"), array(lit(0))).otherwise(tile_ids))
    )
    roots = find_component_roots(
        _find_spanning_links(tiled.withColumn("label", col("set_id")), threshold)
    )
    if oversized.isEmpty():
        return roots

    oversized_members = look_up(members, oversized, ["leader"], "semi", uses="uses")
    oversized_members = materialize(
        _with_component_labels(
            oversized_members.dropDuplicates(["leader", "set_id"]), roots
        )
    )
    candidates = _expand_candidate_tile_pairs(
        oversized_members, min(tile_shingles, 2 * partition_weight)
    )
    new_links = materialize(_find_spanning_links(candidates, threshold))
    return (
        roots
        if new_links.isEmpty()
        else find_component_roots(roots.unionByName(new_links))
    )


def _expand_candidate_tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate each member for every tile pair (keyed by ``tile``) that could yield a new link.

    Each neighbourhood is split into one part per component larger than a tile, plus a remainder.
    Only the remainder can have new internal links.
    """
    remainder = lit(b"rest")
    large_components = materialize(
        _tile_counts(members, ["leader", "label"], tile_shingles).where("tiles > 1")
    )
    part = when(isnotnull("tiles"), col("label")).otherwise(remainder)
    members = look_up(members, large_components, ["leader", "label"], uses="uses")
    members = members.withColumn("part", part).drop("tiles", "uses")

    parts = materialize(_tile_counts(members, ["leader", "part"], tile_shingles))
    other_parts = parts.selectExpr("leader", "part AS other", "tiles AS other_tiles")
    needs_comparison = (col("part") != col("other")) | (col("part") == remainder)
    part_pairs = materialize(parts.join(other_parts, "leader").where(needs_comparison))
    member_tile = struct("part", _tile_index(seed=3).alias("number"))
    other_tile = struct(col("other").alias("part"), "number")
    return (
        look_up(members, part_pairs, ["leader", "part"], "inner", uses="uses")
        .withColumn("number", explode(sequence(lit(0), col("other_tiles") - 1)))
        .withColumn(
            "tile",
            xxhash64(least(member_tile, other_tile), greatest(member_tile, other_tile)),
        )
    )


def _find_spanning_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return links between labels that span the connected components within each tile."""

    def connect_tile(tile: pa.Table) -> pa.Table:
        labels = combine_chunks(tile["label"]).dictionary_encode()
        label_indices = labels.indices.to_numpy()
        roots = np.empty(len(labels.dictionary), np.int64)
        roots[label_indices] = _build_signature_tree(tile).connect(
            label_indices, threshold
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            [*map(labels.dictionary.take, (non_roots, roots[non_roots]))],
            ["node", "root"],
        )

    tiles = members.select("leader", "tile", "set_id", "label", "shingles")
    tiles = tiles.repartition("leader", "tile").dropDuplicates(
        ["leader", "tile", "set_id"]
    )
    return tiles.groupBy("leader", "tile").applyInArrow(
        connect_tile, "node binary, root binary"
    )


def _count_links_per_set(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return the links per row (``n_links``) and row count (``uses``) of each set with links."""
    set_columns = (
        any_value(name, True).alias(name)
        for name in ("n_shingles", "shingles", "leaders")
    )
    by_set = sets.where("set_id IS NOT NULL").groupBy("set_id")
    distinct_sets = materialize(by_set.agg(count("*").alias("copies"), *set_columns))
    members = distinct_sets.select(
        "*",
        (col("n_shingles") + _SET_OVERHEAD).alias("weight"),
        explode("leaders").alias("leader"),
    )
    tile_counts = materialize(_tile_counts(members, ["leader"], tile_shingles))
    candidates = (
        look_up(members, tile_counts, ["leader"], "inner", uses="uses")
        .withColumn("tile", _tile_index(seed=4))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .withColumn(
            "earlier",
            F.filter("leaders", lambda other_leader: other_leader < col("leader")),
        )
        .select(
            "leader", "low", "high", "tile", "set_id", "copies", "earlier", "shingles"
        )
    )
    near_duplicate_counts = candidates.groupBy("leader", "low", "high").applyInArrow(
        lambda tiles: _count_tile_links(tiles, threshold),
        "set_id binary, n_links bigint",
    )
    exact_duplicate_counts = distinct_sets.selectExpr(
        "set_id", "copies - 1 AS n_links", "copies"
    )
    counts_by_set = near_duplicate_counts.unionByName(
        exact_duplicate_counts, allowMissingColumns=True
    ).groupBy("set_id")
    totals = counts_by_set.agg(
        F.sum("n_links").alias("n_links"), F.max("copies").alias("uses")
    )
    return materialize(totals.where("n_links > 0"))


def _count_tile_links(tiles: pa.Table, threshold: Fraction) -> pa.Table:
    """Count the rows each set links to within a single tile, or across a pair of tiles.

    Two sets may share several neighbourhoods, so their link is counted only in the first.
    """
    is_single_tile = tiles["low"][0] == tiles["high"][0]
    labels = np.arange(len(tiles)) if is_single_tile else tiles["tile"].to_numpy()
    earlier_leaders = [*map(frozenset, tiles["earlier"].to_pylist())]
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    for left, right in _build_signature_tree(tiles).links(labels, threshold):
        pairs = zip(left.tolist(), right.tolist())
        is_new = np.array(
            [earlier_leaders[i].isdisjoint(earlier_leaders[j]) for i, j in pairs], bool
        )
        np.add.at(link_counts, left[is_new], copies[right[is_new]])
        np.add.at(link_counts, right[is_new], copies[left[is_new]])
    return pa.table({"set_id": tiles["set_id"], "n_links": link_counts}).filter(
        link_counts > 0
    )


def _build_signature_tree(members: pa.Table) -> SignatureTree:
    packed = Ragged.of_bytes(members["shingles"])
    return SignatureTree(Ragged(packed.values.view(np.uint64), packed.offsets // 8))


def _with_component_labels(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``label``, the minimum set id that each set is known to be connected to."""
    with_roots = look_up(sets, roots.withColumnRenamed("node", "set_id"), ["set_id"])
    return with_roots.withColumn("label", coalesce("root", "set_id")).drop("root")


def _tile_counts(
    members: DataFrame, group_keys: list[str], tile_shingles: int
) -> DataFrame:
    n_tiles = ceil(F.sum("weight") / tile_shingles)
    return members.groupBy(*group_keys).agg(
        n_tiles.alias("tiles"), count("*").alias("uses")
    )


def _tile_index(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "set_id"), col("tiles"))
