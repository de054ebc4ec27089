"""Tests that pre-tokenization, BPE merge replay and token counts match the reference libraries."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sluice.llm.arrays import Ragged, split_text_batch, rebatch_by_text_size
from sluice.llm.byte_bpe import MergeReplay, Vocabulary, decode, encode
from sluice.llm.pretokens import (
    tiktoken_splitter,
    resolve_tokenizer_path,
    tokenizers_splitter,
)
from sluice.llm.token_counts import WordBpe, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_edge_case_documents,
    documents,
    random_words,
)
from tests.support import make_dataframe, get_physical_plan, values

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"'' \n\tstrevmldSé漢1½!😀\xa0\u2003\u0301Σİ",
    "'ll",
    "<|endoftext|>",
    "ing",
]
LONG_TEXT = " ".join(random_words(random.Random(0), 100_000))

batches = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def byte_level() -> tuple[Vocabulary, tiktoken.Encoding]:
    path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return Vocabulary.load(path), make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def word_level() -> tuple[WordBpe, Tokenizer]:
    path = resolve_tokenizer_path("word_bpe_49k.json")
    return WordBpe.load(path), Tokenizer.from_file(path)


@hypothesis_settings
@given(batches)
def test_splitter_matches_reference_regex(texts):
    texts = [regex.sub(r"[^\x00-\u2fff漢😀]", "", text) for text in texts]
    pretokens = tiktoken_splitter().byte_level(Ragged.of_bytes(pa.array(texts)))
    actual = [
        pretokens.distinct.take(indices).cast(pa.string()).to_pylist()
        for indices in pretokens.picks
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@hypothesis_settings
@given(
    st.lists(
        st.text("abc", min_size=2, max_size=4), unique=True, min_size=10, max_size=40
    ),
    st.lists(st.text("abc", min_size=1, max_size=30), unique=True),
)
def test_merge_replay_matches_tiktoken_for_arbitrary_rank_order(tokens, words):
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    ids = MergeReplay(pa.array(words, pa.large_binary()), Vocabulary.of(ranks)).run()
    assert [token_ids.tolist() for token_ids in ids] == [
        *map(make_tiktoken_encoding(ranks).encode_ordinary, words)
    ]


@hypothesis_settings
@given(batches)
def test_token_counts_match_reference_on_arbitrary_text(word_level, texts):
    word_bpe, reference = word_level
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert word_bpe.count(pa.array(texts), tokenizers_splitter()).tolist() == expected


def test_encodes_and_decodes_edge_case_rows(spark, byte_level):
    vocabulary, reference = byte_level
    docs = make_edge_case_documents(
        spark, [LONG_TEXT, *EDGE_CASE_TEXTS], "ids", "decoded"
    )
    encoded = encode(docs, vocabulary, round_trip=True)
    for result in (encoded, decode(encoded, vocabulary)):
        assert "Exchange" not in get_physical_plan(result)
        for row in assert_passed_through(result, docs, "ids", "decoded"):
            assert row["ids"] == reference.encode_ordinary(row["text"] or "")
            assert row["decoded"] == (row["text"] or "").encode()


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark, byte_level):
    def decode_ids(ids: list | None) -> list:
        df = make_dataframe(spark, [{"ids": ids}], "ids array<int>")
        return values(decode(df, byte_level[0]), "decoded")

    assert decode_ids(None) == [b""]
    with pytest.raises(PythonException, match="out of bounds"):
        decode_ids([10**6])


def test_counts_tokens_in_edge_case_rows(spark, word_level):
    word_bpe, reference = word_level
    result_columns = "n_bytes", "n_tokens", "over_limit"
    docs = make_edge_case_documents(
        spark, [LONG_TEXT, *EDGE_CASE_TEXTS], *result_columns
    )
    for row in assert_passed_through(
        count_tokens(docs, word_bpe, limit=2), docs, *result_columns
    ):
        text = row["text"] or ""
        n_tokens = len(reference.encode(text, add_special_tokens=False))
        assert [row[name] for name in result_columns] == [
            len(text.encode()),
            n_tokens,
            n_tokens > 2,
        ]


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_handles_empty_or_null_input(spark, byte_level, word_level, texts):
    docs = documents(spark, texts)
    assert values(encode(docs, byte_level[0]), "ids") == [[]] * len(texts)
    assert values(count_tokens(docs, word_level[0]), "n_tokens") == [0] * len(texts)


def test_handles_invalid_utf8(spark, byte_level, word_level):
    # The text is intentionally malformed.
    docs = spark.sql("SELECT string(X'61FF20E282') AS text")
    assert values(encode(docs, byte_level[0], round_trip=True), "decoded") == [
        b"a\xff \xe2\x82"
    ]
    expected = len(word_level[1].encode("a\ufffd \ufffd"))
    assert values(count_tokens(docs, word_level[0]), "n_tokens") == [expected]


def test_word_bpe_rejects_byte_level_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.load(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_rebatching_by_size_preserves_all_rows():
    texts = pa.array(["x" * 100, None, "y" * 5000, *["z" * 100] * 30])
    tables = [*rebatch_by_text_size([pa.record_batch({"text": texts})] * 2, 1000)]
    assert pa.concat_tables(tables)["text"].to_pylist() == texts.to_pylist() * 2
    assert pa.concat_arrays([*split_text_batch(texts, 1000)]) == texts
    assert max(map(len, [*tables, *split_text_batch(texts, 1000)])) <= 7
