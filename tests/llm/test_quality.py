"""Tests for quality statistics, boilerplate removal and filtering. All texts are synthetic."""

import random
from collections import Counter

import duckdb

from sluice.llm.quality import (
    RESULT_COLUMNS,
    QualityThresholds,
    assess_quality,
    filter_by_quality,
)
from sluice.llm.queries import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_edge_case_documents,
    documents,
    random_words,
    split_words,
)
from tests.support import get_physical_plan, values


def own_line(letter: str, n_words: int = 10) -> str:
    return " ".join(letter * length for length in range(1, n_words + 1))


def test_statistics_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a", "a ", "b ", "#é ", "\n", "\r\n", "a b\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(80)]
    docs = make_edge_case_documents(
        spark,
        [" ".join(random_words(rng, 60_000, 12)), *EDGE_CASE_TEXTS, *texts],
        *RESULT_COLUMNS,
    )
    assessed = assess_quality(docs)
    assert "Python" not in get_physical_plan(assessed)
    for row in assert_passed_through(assessed, docs, *RESULT_COLUMNS):
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        ngrams = [*zip(*(words[shift:] for shift in range(5)))]
        counts = Counter(ngrams)
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
        assert [row[name] for name in RESULT_COLUMNS[:6]] == [
            len(words),
            sum(map(len, words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 10 or 5 * len(repeated_positions) > len(words),
        ]
        assert (
            len(split_words(row["clean_text"])) == len(words) - row["n_removed_words"]
        )
        assert not (row["kept"] and row["base_failed"])


def test_removes_per_host_boilerplate_and_drops_documents_with_too_little_content(
    spark, join_plan
):
    footer = own_line("z", 60)
    texts = [
        f"Page 1 of 3\n{own_line('a')}\n\n",
        f"{own_line('b')}\n PAGE  22\tof 7\r\n{own_line('c')}",
        f"page 5 of 5\n{own_line('d', 9)}",
        *(f"{own_line(letter, n)}\n{footer}" for letter, n in zip("efg", (10, 14, 15))),
        f"Page 1 of 3\n{own_line('h')}",
    ]
    docs = documents(spark, texts, source=[None] * 6 + ["other"])
    filtered = filter_by_quality(docs, QualityThresholds(line_documents=2))
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id", "text") == [
        (0, f"{own_line('a')}\n\n"),
        (1, f"{own_line('b')}\n{own_line('c')}"),
        (5, own_line("g", 15)),
        (6, texts[6]),
    ]


def test_keeps_exact_duplicates_and_lines_below_host_frequency_threshold(spark):
    texts = [own_line("a")] * 20 + [f"shared\n{own_line(letter)}" for letter in "bcd"]
    docs = documents(spark, [*texts, *map(own_line, "ef")])
    filtered = filter_by_quality(
        docs, QualityThresholds(line_documents=2, line_percent=50)
    )
    assert values(filtered, "text") == values(docs, "text")


def test_removes_footers_but_keeps_near_duplicates_on_large_host(spark, join_plan):
    rng = random.Random(15)

    def make_line(n_words: int) -> str:
        # Synthetic words.
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))

    footer, notice, quote, article = map(make_line, (3, 40, 5, 50))
    paragraphs = [make_line(20) for _ in range(4)]
    # No line appears in more than 1% of the 16,000 texts. Cases are (text, expected words removed).
    cases = [(f"{make_line(12)}\n{footer}", 3) for _ in range(101)]
    cases += [(f"{make_line(12)}\n{notice}", 40) for _ in range(150)]
    cases += [(f"{make_line(12)}\n{quote}", 0) for _ in range(100)] * 2
    cases += [(f"{article}\n{make_line(2)}", 0) for _ in range(130)]
    cases += [(f"{article}\n{make_line(2)}\n{footer}", 3) for _ in range(20)]
    full_text = "\n".join(paragraphs)
    cases += [
        (full_text.replace(paragraph, f"{paragraph} {make_line(1)}"), 0)
        for paragraph in paragraphs * 50
    ]
    cases += [(make_line(10), 0) for _ in range(16_000 - len(cases))]
    docs = documents(spark, [text for text, _ in cases])

    expected = [
        (doc_id, n_removed, True) for doc_id, (_, n_removed) in enumerate(cases)
    ]
    assert values(assess_quality(docs), "doc_id", "n_removed_words", "kept") == expected
    with duckdb.connect() as conn:
        sql_result = conn.register("documents", docs.toArrow()).sql(
            QUALITY_VERDICTS_SQL
        )
        assert (
            sorted(sql_result.select("doc_id, n_removed_words, kept").fetchall())
            == expected
        )


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
