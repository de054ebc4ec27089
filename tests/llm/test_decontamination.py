"""Benchmark passages are found exactly. All texts are made up for the tests."""

import random
import re

import pytest

from sluice.llm.decontamination import (
    RESULT_COLUMNS,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_edge_case_documents,
    documents,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_physical_plan, values


def benchmark(spark, items: list[tuple]):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return with_conflicting_columns(
        make_dataframe(spark, rows, "item_id bigint, text string")
    )


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(
    text: str | None, items: list[tuple], window: int
) -> tuple[list, list]:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        ngrams = [
            theirs[at : at + size] for at in range(len(theirs) - size + 1) if size
        ]
        for start in range(len(own)):
            if own[start : start + size] in ngrams:
                hit |= {*range(start, start + size)}
                found.add(item_id)
    return sorted(hit), sorted(found - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 1500])
def test_hits_equal_brute_force(spark, max_broadcast_bytes):
    chance = random.Random(3)

    def text(n_words: int) -> str:
        picks = chance.choices(["a", "A", "b", "é", "É", "7", "c\xa0d"], k=n_words)
        return "".join(word + chance.choice([" ", ", ", "_", "\n"]) for word in picks)

    items = [
        (number % 9, text(size)) for number, size in enumerate([2, 3, 4, 5, *[8] * 8])
    ]
    items += [(None, text(5)), (20, None), (21, "?!"), (22, "One"), items[4]]
    docs = make_edge_case_documents(
        spark, [*EDGE_CASE_TEXTS, text(30_000), *map(text, range(60))], *RESULT_COLUMNS
    )
    marked = find_contamination(docs, benchmark(spark, items), 4, max_broadcast_bytes)
    assert "Python" not in get_physical_plan(marked)
    for row in assert_passed_through(marked, docs, *RESULT_COLUMNS):
        hit, item_ids = brute_force_matches(row["text"], items, 4)
        assert [
            at for span in row["spans"] for at in range(span["start"], span["end"])
        ] == hit
        assert (row["n_words"], row["n_hit"]) == (len(words(row["text"])), len(hit))
        assert (row["item_ids"], row["contaminated"]) == (item_ids, bool(hit))


def test_spans_or_documents_are_removed(spark):
    docs = documents(
        spark, ["- Keep, THE answer: is this. The answer is", "the answer", None]
    )
    items = benchmark(spark, [(1, "the answer is")])
    assert values(drop_contaminated(docs, items), "doc_id") == [1, 2]
    cut = remove_contaminated_spans(docs, items)
    assert cut.columns == docs.columns
    assert values(cut, "doc_id", "text") == [
        (0, "- Keep, this. "),
        (1, "the answer"),
        (2, None),
    ]


def test_either_table_may_be_empty(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert values(
        find_contamination(documents(spark, ["a"]), benchmark(spark, [])), "n_hit"
    ) == [0]
