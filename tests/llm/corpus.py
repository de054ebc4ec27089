"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, timestamp_seconds

from tests.support import collect_dicts, make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\xa0b \u2003c",
    "  two  words\n",
    "it's we'll 'd ''s I'M x'rex '",
    "a\x00b \x1c\x85\xa0\u2003\u3000 c\u200b",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u0301 ﬁ Ⅷ ½ ٣4",
    "😀😀 漢字 𝔘𝔫𝔦 \U0010ffff",
    "<|endoftext|>",
    "a <|endoftext|>  b<|startoftext|>'s <|ENDOFTEXT|> <|endof",
    "text|> " + "ab" * 3000 + " " * 500 + "!" * 999,
]

# Column names that the operators use internally, plus some that are hard to reference.
CONFLICTING_COLUMN_NAMES = (
    "words body host block shard hash start line lines removed encoded sums margin first "
    "label part payload size position _0 _1 _salt _their_doc_id a.b"
).split()


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, source="s"
) -> DataFrame:
    sources = source if isinstance(source, list) else [source] * len(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, sources)
    return make_dataframe(
        spark,
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_documents(
    spark: SparkSession, texts: list, *result_cols: str
) -> DataFrame:
    """Build documents with null and duplicate IDs, a duplicate row, null sources and conflicting columns."""
    ids = [None if i % 7 == 3 else i // 2 for i in range(len(texts))]
    sources = [None if i % 2 else "s" for i in range(len(texts))]
    docs = documents(spark, texts + texts[-1:], ids + ids[-1:], sources + sources[-1:])
    return with_conflicting_columns(docs, *result_cols)


def with_conflicting_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    conflicting_cols = {
        name: lit("mine")
        for name in [*CONFLICTING_COLUMN_NAMES, *map(str.upper, result_cols)]
    }
    non_string_cols = {
        "map": create_map(lit(1), lit(2)),
        "time": timestamp_seconds(lit(5)),
    }
    return df.withColumns(conflicting_cols | non_string_cols)


def assert_passed_through(
    result_df: DataFrame, docs: DataFrame, *result_cols: str
) -> list[dict]:
    """Assert that all rows and passthrough columns are preserved, and return the collected rows.

    Each result column must appear exactly once.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in result_cols
    ]
    assert result_df.columns == [*passthrough_cols, *result_cols]
    result_rows = collect_dicts(result_df)
    input_rows = collect_dicts(docs)

    def count_passthrough_values(rows: list[dict]) -> Counter:
        return Counter(
            str([row[name] for name in passthrough_cols if name != "text"])
            for row in rows
        )

    assert count_passthrough_values(result_rows) == count_passthrough_values(input_rows)
    return result_rows


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
