"""Quality rules: statistics of each text, and lines that a host repeats across its documents.

Menus, footers and notices show as lines that many documents of one host share. They are removed,
and a document that has little else is rejected. Everything here is a built-in expression.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from sluice.llm.frames import (
    hash_columns,
    let,
    look_up,
    restore,
    set_aside,
    text_or_empty,
)
from sluice.plans.joins import join_matching
from sluice.plans.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
    "clean_text",
)


@dataclass(frozen=True)
class QualityThresholds:
    """When a text fails, when a line is boilerplate, and when a document is depleted.

    A line goes if more than ``line_documents`` of its host's documents have it, and also more than
    ``line_percent`` of them. A document must have ``min_words`` both before and after that, and
    keep ``min_kept_percent`` of its words.

    Whatever its share, the line goes if more than ``max_line_documents`` have it beside content of
    their own. Near copies have too little of that, so their number does not wipe out their group.
    """

    min_words: int = 10
    max_repeat_percent: float = 20
    line_documents: int = 5
    line_percent: float = 1
    min_kept_percent: float = 20
    max_line_documents: int = 100


def assess_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Add the statistics of ``text``, its ``clean_text`` and whether the document is ``kept``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines with a word that equal
    an earlier line, and ``n_repeat_words`` the words in runs of five that the text has twice.
    ``base_failed`` says that it is too short or too repetitive by itself.

    Across documents, lines are compared in lower case, with white space evened out and all numbers
    alike. Documents with the same text count once, so copies do not make each other boilerplate.

    Every row is returned, and repeated rows get the same result. A null or empty text has no words
    and fails; its clean text is itself. Null hosts form one host. Ids may be null or shared. Other
    columns pass through, but for those that have the name of one of the ``RESULTS``.
    """
    rows = set_aside(docs.select("*", hash_columns(host)), "doc_id", "text")
    rows = rows.withColumnRenamed(rows.columns[-1], "host").withColumn(
        "body", hash_columns("text")
    )
    measured = _with_statistics(rows)
    removals = _boilerplate_by_document(rows, limits)

    n_words, gone = col("n_words"), col("removed")
    n_left = n_words - col("n_removed_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    assessed = (
        join_matching(
            measured, removals, ["doc_id"], "left", strictly_on=["host", "body"]
        )
        .withColumn(
            "n_removed_lines", coalesce(array_size(gone), lit(0)).cast("bigint")
        )
        .withColumn("n_removed_words", coalesce(_sum_word_counts(gone), lit(0)))
        .withColumn("base_failed", (n_words < limits.min_words) | is_repetitive)
        .withColumn(
            "kept",
            ~col("base_failed") & ~_has_too_few_words_left(n_left, n_words, limits),
        )
        .withColumn(
            "clean_text",
            when(gone.isNull(), col("text")).otherwise(_remove_lines(gone)),
        )
    )
    return restore(assessed, docs, *RESULT_COLUMNS)


def filter_by_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The rows that ``assess`` keeps, with the clean text as ``text`` and no further columns."""
    assessed = assess_quality(
        set_aside(docs, "doc_id", "text", host.lower()), limits, host
    )
    return restore(assessed.where("kept").withColumn("text", col("clean_text")), docs)


def _sum_word_counts(lines: Column) -> Column:
    return aggregate(lines.words, lit(0).cast("bigint"), lambda total, n: total + n)


def _has_too_few_words_left(
    n_left: Column, n_words: Column, limits: QualityThresholds
) -> Column:
    return (n_left < limits.min_words) | (
        100 * n_left < limits.min_kept_percent * n_words
    )


def _with_statistics(rows: DataFrame) -> DataFrame:
    text = text_or_empty()

    def measure(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        has_windows = size(words) > _REPEAT_WINDOW
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda own: size(own) - size(array_distinct(own))
            ),
            "n_repeat_words": when(has_windows, _count_repeated_words(words)).otherwise(
                0
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    # Filters stay above a generator, so a filter on these columns does not compute them again.
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return rows.select("*", inline(transform(array(words), measure)))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur twice.

    Sorting numbers that hold a window's hash and start finds the few windows that may have a twin.
    Only those are then sorted and compared by their words.
    """
    width = lit(_REPEAT_WINDOW)

    def hashed(start: Column) -> Column:
        return (
            shiftleft(F.hash(F.slice(words, start, width)).cast("bigint"), 32) + start
        )

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        window = concat_ws(" ", F.slice(words, start, width))
        return struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        new = transform(starts, lambda own, at: least(own - get(starts, at - 1), width))
        return aggregate(new, lit(0), lambda total, n: total + n)

    numbers = transform(sequence(lit(1), size(words) - width + 1), hashed)
    suspects = _filter_to_duplicate_keys(numbers, lambda number: shiftright(number, 32))
    repeats = _filter_to_duplicate_keys(
        transform(suspects, spelled), lambda own: own.window
    )
    return let(sort_array(repeats.start), covered)


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key, which must lead their order, another item has too."""

    def keep(ranked: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            before = key(get(ranked, at - 1))
            after = key(get(ranked, at + 1))
            return (key(own) == before) | (key(own) == after)

        return F.filter(ranked, has_twin)

    return let(sort_array(items), keep)


def _boilerplate_by_document(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """For each document that has boilerplate, the ``number`` and ``words`` of those lines."""
    document = ["doc_id", "host", "body"]
    profiles = materialize(rows.select(*document, _hashed_lines().alias("lines")))
    lines = profiles.select(*document, inline("lines"))

    texts = count_distinct("body")
    uses = count("*").alias("uses")
    counted = lines.groupBy("host", "line").agg(texts.alias("texts"), uses)
    shared = materialize(counted.where(col("texts") > limits.line_documents))
    hosts = materialize(
        profiles.groupBy("host").agg(texts.alias("of_host"), count("*").alias("rows"))
    )
    frequent = materialize(
        look_up(shared, hosts, ["host"], "inner", uses="rows")
        .withColumn(
            "by_share", 100 * col("texts") > limits.line_percent * col("of_host")
        )
        .where(col("by_share") | (col("texts") > limits.max_line_documents))
        .select("host", "line", "uses", "by_share")
    )
    by_count = _boilerplate_by_count(profiles, frequent, limits)
    boilerplate = materialize(
        frequent.where("by_share").drop("by_share").unionByName(by_count)
    )
    found = look_up(lines, boilerplate, ["host", "line"], "semi", uses="uses")
    return found.groupBy(*document).agg(
        collect_set(struct("number", "words")).alias("removed")
    )


def _boilerplate_by_count(
    profiles: DataFrame, frequent: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Of the frequent lines with a small share, those that many texts have beside their own.

    A text counts for such a line if losing all frequent lines would not deplete it, and would leave
    more words than its other such lines have. An edited paragraph of a near copy is less than that.
    """
    sized = profiles.withColumn("n_words", _sum_word_counts(col("lines")))
    lines = sized.select("host", "body", "n_words", inline("lines"))
    found = collect_set(struct("number", "line", "words", "uses", "by_share"))
    return (
        look_up(lines, frequent, ["host", "line"], "inner", uses="uses")
        .groupBy("host", "body", "n_words")
        .agg(found.alias("found"))
        .withColumn("n_own", col("n_words") - _sum_word_counts(col("found")))
        .where(~_has_too_few_words_left(col("n_own"), col("n_words"), limits))
        .withColumn("undecided", F.filter("found", lambda line: ~line.by_share))
        .withColumn("n_undecided", _sum_word_counts(col("undecided")))
        .select("host", "body", "n_own", "n_undecided", inline("undecided"))
        .where("n_own > n_undecided - words")
        .groupBy("host", "line", "uses")
        .agg(count_distinct("body").alias("texts"))
        .where(col("texts") > limits.max_line_documents)
        .drop("texts")
    )


def _hashed_lines() -> Column:
    """The ``number``, hash and count of ``words`` of each line that has a word."""

    def describe(line: Column, number: Column) -> Column:
        gaps = octet_length(line) - octet_length(replace(line, lit(" ")))
        words = when(line != "", gaps + 1).otherwise(0).alias("words")
        return struct(number.alias("number"), xxhash64(line).alias("line"), words)

    text = regexp_replace(lower(text_or_empty()), "[0-9]+", "0")
    text = regexp_replace(text, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    lines = transform(split(text, "\n"), lambda line: trim(line))
    return F.filter(transform(lines, describe), lambda line: line.words > 0)


def _remove_lines(removed: Column) -> Column:
    def other_lines(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), size(lines) - 1), removed.number)
        return concat_ws("\n", transform(numbers, lambda number: get(lines, number)))

    return let(split("text", "\n"), other_lines)
