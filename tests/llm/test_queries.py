"""Tests for the full-table queries and the corpus pipeline, using the sample tables."""

import base64
import hashlib
import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm import queries
from sluice.llm.byte_bpe import decode
from sluice.llm.pretokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, documents
from tests.llm.test_tokenizers import make_tiktoken_encoding
from tests.support import collect_dicts, values, write_log

QUERIES_WITH_SQL = [
    name for name in vars(queries) if f"{name.upper()}_SQL" in vars(queries)
]


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark", "conversations"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        actual = conn.from_arrow(getattr(queries, name)(spark, folder).toArrow())
        expected = conn.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert actual.order("ALL").fetchall() == expected.order("ALL").fetchall() != []


def test_components_include_link_count_per_document(spark, tmp_path):
    # Three prefixes of a synthetic text, plus a duplicate. Only adjacent lengths meet the threshold.
    chain = [" ".join(f"w{i}" for i in range(size)) for size in (40, 43, 46, 46)]
    docs = documents(spark, [*chain, "other", None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.jaccard_components(spark, str(tmp_path))
    expected = [(0, 0, 1), (1, 0, 3), (2, 0, 2), (3, 0, 2), (4, 4, 0), (5, 5, 0)]
    assert values(result, "doc_id", "component_id", "n_links") == expected


def test_encoding_matches_tiktoken(spark, folder, texts):
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    reference = make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )
    result = queries.bpe_round_trip(spark, folder)
    assert values(result, *result.columns) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(
            texts.items(), map(reference.encode_ordinary, texts.values())
        )
    ]


def test_token_counts_match_reference_tokenizer(spark, folder, texts):
    reference = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    counts = [
        len(reference.encode(text, add_special_tokens=False)) for text in texts.values()
    ]
    result = queries.token_counts(spark, folder)
    assert values(result, *result.columns) == [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]


def test_shard_token_ids_match_reference_tokenizer(spark, folder, texts):
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    start = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*reference.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = queries.token_shard_round_trip(spark, folder)
    assert values(result, *result.columns) == expected


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir)
    rows = collect_dicts(
        scored.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    outcomes = [(row["toxic"], row["predicted"]) for row in rows if row["held_out"]]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(11)

    def make_text(n_words: int) -> str:
        # Synthetic words.
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))

    clean, duplicate, passage, benchmark_text, suffix_a, suffix_b = map(
        make_text, (40, 100, 55, 12, 40, 40)
    )
    bodies = [make_text(20) for _ in range(6)]
    texts = [
        clean,
        "too short",
        None,
        duplicate,
        duplicate,
        f"{duplicate} more",
        f"{make_text(30)} {benchmark_text}",
    ]
    texts += [
        f"{passage} {suffix_a}",
        f"{passage} {suffix_b}",
        *(f"Menu\n{body}" for body in bodies),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_rows = [{"item_id": 1, "text": benchmark_text}]
    write_log(
        benchmark_rows, "item_id bigint, text string", tmp_path / "benchmark.parquet"
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    decoded = decode(encoded, queries.load_multilingual_vocabulary())
    expected_texts = {
        0: clean,
        3: duplicate,
        7: suffix_a,
        8: suffix_b,
        **dict(enumerate(bodies, 9)),
    }
    expected = [
        (doc_id, text.encode(), True) for doc_id, text in expected_texts.items()
    ]
    assert values(decoded, "doc_id", "decoded", "round_trips") == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    clean = " ".join(f"word{'x' * length}" for length in range(50))
    docs = make_edge_case_documents(
        spark, [clean, *EDGE_CASE_TEXTS], "n_words", "kept", "n_removed", "spans", "ids"
    )
    result = stage(spark, docs, folder)
    if name == "bpe_encoding":
        assert values(result, "round_trips") == [True] * docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert clean in [row["text"] for row in collect_dicts(result)]
    assert stage(spark, docs.limit(0), folder).isEmpty()
