"""Tests that token IDs round-trip losslessly through grammar compression and shard files."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluice.llm.grammar import compress
from sluice.llm.pretokens import resolve_tokenizer_path
from sluice.llm.token_shards import ShardReader, read_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    random_words,
)
from tests.support import collect_dicts, values

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40))),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(runs, data):
    ids = np.array(
        [
            70_000,
            *(token_id for phrase, repeats in runs for token_id in phrase * repeats),
        ],
        np.int32,
    )
    grammar, symbols = compress(ids)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(symbols, 0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(symbols, start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("ids", [np.zeros(100_001, int), np.tile(np.arange(70_000), 8)])
def test_nested_rules_compress_repetitive_input(ids):
    grammar, symbols = compress(ids)
    assert len(symbols) < len(ids) / 4 and grammar.lengths.max() > 4
    assert np.array_equal(grammar.expand(symbols, 0, len(ids)), ids)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    output_dir = str(tmp_path / "with space")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, n, 50)) for n in [30_000, *range(150)]),
    ]
    docs = make_edge_case_documents(spark, texts, "n_tokens")
    assert (
        write_shards(
            docs.repartition(5), output_dir, tokenizer, EOS_TOKEN_ID, 2000
        ).count()
        > 10
    )

    rows = collect_dicts(read_shards(spark, output_dir).orderBy("start"))
    reference = Tokenizer.from_file(tokenizer)
    expected = [
        (
            doc_id,
            [*reference.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
        )
        for doc_id, text in values(docs, "doc_id", "text")
    ]
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in expected]
    assert sorted(str((row["doc_id"], row["ids"])) for row in rows) == sorted(
        map(str, expected)
    )
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4")) for row in rows
    )


def test_range_read_does_not_scan_entire_shard(spark, tmp_path, tokenizer):
    text = " ".join(random_words(random.Random(2), 50_000, 300))
    (shard_info,) = collect_dicts(
        write_shards(documents(spark, [text]), str(tmp_path), tokenizer, EOS_TOKEN_ID)
    )
    ids = [*Tokenizer.from_file(tokenizer).encode(text).ids, EOS_TOKEN_ID]
    assert shard_info["n_bytes"] < len(ids)
    with open(tmp_path / shard_info["file"], "rb") as shard_file:
        reader = ShardReader(shard_file)
        assert reader.document(0).tolist() == ids
        for start, end in [
            (len(ids), len(ids)),
            (len(ids) - 1, len(ids)),
            (0, 0),
            (777, 9001),
        ]:
            assert reader.ids(start, end).tolist() == ids[start:end]
        assert shard_file.tell() < shard_info["n_bytes"] / 2
        with pytest.raises(IndexError):
            reader.ids(0, len(ids) + 1)


def test_ignores_failed_attempt_files_and_rejects_overwrite(spark, tmp_path, tokenizer):
    (tmp_path / "part-0-lost.repair").write_bytes(b"half")
    write_shards(documents(spark, []), str(tmp_path), tokenizer, EOS_TOKEN_ID)
    assert read_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ["a"]), str(tmp_path), tokenizer, EOS_TOKEN_ID)


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_shards(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path("word_bpe_49k.json"),
            EOS_TOKEN_ID,
        )
