"""Detect and remove benchmark contamination in training text.

The benchmark's normalised n-grams are broadcast as a hash table. Each sliding window of each
document is looked up by hash, and matches are verified by comparing the words. The corpus's
windows are never shuffled. Only built-in Spark expressions are used.
"""

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from sluice.llm.frames import hash_columns, let, restore, set_aside, text_or_empty
from sluice.plans.joins import join_matching
from sluice.plans.scratch import materialize

# Larger benchmarks are broadcast in chunks of this size, with one corpus scan per chunk.
MAX_BROADCAST_BYTES = 128 << 20
_ENTRY_BYTES = 64

_WORD_CHARS = r"a-z0-9A-Z\x{80}-\x{10FFFF}"
_WORD_PATTERN = f"[{_WORD_CHARS}]+"

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate the spans of ``text`` that share a ``window``-word n-gram with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Items
    shorter than ``window`` must match in full, and items without words never match. ``spans`` lists
    the runs of matched words as a zero-based ``start`` and exclusive ``end``; ``n_hit`` is their
    total length, and ``item_ids`` holds the sorted ids of the matched items.

    Every row is returned, and duplicate rows get the same result. Null or empty text has no words
    and is not contaminated. Ids may be null or duplicated: items that share an id count once, and
    items with a null id match but are not listed. Other columns pass through unless their name is
    in ``RESULT_COLUMNS``.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    keyed_df = set_aside(docs, "doc_id", "text").withColumn(
        "body", hash_columns("text")
    )
    chunks = _split_for_broadcast(
        materialize(_build_benchmark_ngrams(benchmark, window)), max_broadcast_bytes
    )
    matches = reduce(
        DataFrame.union,
        (materialize(_find_ngram_matches(keyed_df, *chunk)) for chunk in chunks),
    )
    doc_matches = matches.groupBy("doc_id", "body").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set(struct("start", "end"))).alias("windows"),
    )
    doc_matches = doc_matches.withColumn("spans", _merge_windows(col("windows"))).drop(
        "windows"
    )

    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    annotated_df = (
        keyed_df.withColumn(
            "n_words", regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
        )
        .transform(join_matching, doc_matches, ["doc_id"], "left", strictly_on=["body"])
        .withColumns({name: coalesce(name, array()) for name in ("item_ids", "spans")})
        .withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})
    )
    return restore(annotated_df, docs, *RESULT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    annotated_df = find_contamination(
        set_aside(docs, "doc_id", "text"), benchmark, window
    )
    return restore(annotated_df.where("NOT contaminated"), docs)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""

    def keep_unmatched_words(words: Column) -> Column:
        starts = concat(array(lit(0)), col("spans.end"))
        ends = concat("spans.start", array(size(words)))
        return flatten(
            zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))
        )

    words = regexp_extract_all("text", lit(f"{_WORD_PATTERN}[^{_WORD_CHARS}]*"), 0)
    leading_separators = regexp_extract("text", f"^[^{_WORD_CHARS}]*", 0)
    cleaned_text = concat_ws("", leading_separators, let(words, keep_unmatched_words))
    annotated_df = find_contamination(
        set_aside(docs, "doc_id", "text"), benchmark, window
    )
    text = when(col("contaminated"), cleaned_text).otherwise(col("text"))
    return restore(annotated_df.withColumn("text", text), docs)


def _with_words(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Split each text into normalised ``words`` and compute their ``hashes``."""
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    # Make the array non-nullable, or Spark would split each text a second time to filter out nulls.
    words = coalesce(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), array())
    words_df = df.select(*passthrough_columns, words.alias("words"))
    return words_df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )


def _explode_windows(words_df: DataFrame, length: Column) -> DataFrame:
    """Return one row per sliding window, with its ``start``, ``length`` and ``hash``."""
    last_start = size("hashes") - col("length")
    starts = when((last_start >= 0) & (col("length") > 0), sequence(lit(0), last_start))
    windows = words_df.withColumn("length", length).withColumn("start", explode(starts))
    return windows.withColumn("hash", xxhash64(_slice_window("hashes")))


def _slice_window(column: str) -> Column:
    return F.slice(column, col("start") + 1, col("length"))


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    windows = _explode_windows(
        _with_words(benchmark, "item_id"), least(size("words"), lit(window))
    )
    ngram = concat_ws(" ", _slice_window("words")).alias("ngram")
    return windows.select("hash", "length", ngram, "item_id").distinct()


def _split_for_broadcast(
    ngrams: DataFrame, max_bytes: int
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield chunks of n-grams small enough to broadcast, with the n-gram lengths to search for."""
    estimated_bytes = F.sum(
        octet_length(concat_ws("", "ngram", "item_id")) + _ENTRY_BYTES
    )
    total_bytes, lengths = ngrams.agg(estimated_bytes, collect_set("length")).first()
    num_chunks = (total_bytes or 0) // max_bytes + 1
    for chunk_id in range(num_chunks):
        yield ngrams.where(
            pmod(hash_columns("hash", "item_id"), num_chunks) == chunk_id
        ), sorted(lengths)


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    ngram_length = explode(lit(lengths).cast("array<int>"))
    return (
        _explode_windows(_with_words(docs, "doc_id", "body"), ngram_length)
        .join(broadcast(ngrams.drop("length")), "hash")
        # Avoid ==, which would become a second join key and build the string for every window.
        .where(
            concat_ws(" ", _slice_window("words")).between(col("ngram"), col("ngram"))
        )
        .selectExpr("doc_id", "body", "item_id", "start", "start + length AS end")
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent.

    With starts and ends sorted independently, a span ends wherever an end precedes the next start.
    """

    def merge_intervals(intervals: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            ends_before_next = (
                get(intervals, index).end < get(intervals, index + 1).start
            )
            return coalesce(ends_before_next, lit(True))

        starts = F.filter(intervals, lambda _, i: has_gap_after(i - 1)).start
        return _zip_spans(
            starts, F.filter(intervals, lambda _, i: has_gap_after(i)).end
        )

    return let(_zip_spans(windows.start, sort_array(windows.end)), merge_intervals)


def _zip_spans(starts: Column, ends: Column) -> Column:
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))
