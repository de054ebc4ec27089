"""Tests for column expressions on hand-picked values. Malformed byte sequences are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit, struct, timestamp_micros

from sluice.functions import envelopes, packing, payloads, times, wire
from sluice.functions.flags import MATCH_RULES
from tests.support import collect_dicts, make_dataframe


@pytest.fixture
def apply(spark):
    def apply(column_fn, inputs, data_type="string"):
        df = make_dataframe(
            spark, [{"input": value} for value in inputs], f"input {data_type}"
        )
        return [
            row["out"]
            for row in collect_dicts(df.select(column_fn(col("input")).alias("out")))
        ]

    return apply


@pytest.mark.parametrize(
    "rule, closing",
    [
        ("contains", {"ACTIVE", "active", "inactive", "", " ACTIVE", "actıve"}),
        ("exact_active", {"ACTIVE"}),
        ("ignore_case", {"ACTIVE", "active"}),
        (
            "exact_inactive",
            {
                "ACTIVE",
                None,
                "active",
                "inactive",
                "",
                "NOT_INACTIVE",
                " ACTIVE",
                "actıve",
            },
        ),
    ],
)
def test_match_rule_closes_gate_for_expected_flags(apply, rule, closing):
    edge_cases = [None, "active", "inactive", "", "NOT_INACTIVE", " ACTIVE", "actıve"]
    flags = ["ACTIVE", "INACTIVE", *edge_cases]
    assert apply(MATCH_RULES[rule], flags) == [flag in closing for flag in flags]


def test_envelope_splits_on_first_separator(apply):
    cases = {
        "A::b::c": ["A", "b::c"],
        "A:::b": ["A", ":b"],
        "::": ["", ""],
        "a": ["a", None],
    }
    assert apply(lambda text: array(*envelopes.split_envelope(text)), cases) == [
        *cases.values()
    ]


def test_envelope_defaults_to_inactive_only_for_null_flag(apply):
    actual = apply(
        lambda flag: envelopes.build_envelope(flag, lit("p")), [None, "", "a::b"]
    )
    assert actual == ["INACTIVE::p", "::p", "a::b::p"]


def test_pack_skips_null_items_and_preserves_null_array(apply):
    arrays = [["a", None, "b"], ["", ""], [None], [], None]
    assert apply(packing.pack, arrays, "array<string>") == ["a;;b", ";;", "", "", None]


def test_unpack_drops_only_trailing_empty_items(apply):
    def reference_unpack(text: str) -> list[str]:
        items = text.split(";;")
        while items and not items[-1]:
            items.pop()
        return items

    texts = [
        "".join(chars) for size in range(8) for chars in product("a;", repeat=size)
    ]
    assert apply(packing.unpack, [None, *texts]) == [[], *map(reference_unpack, texts)]


def test_amount_must_start_payload_and_have_two_decimals(apply):
    cases = {
        '{"amount":"12.50","ref":"x"}': Decimal("12.50"),
        '{"amount":"-999999999999.99"': Decimal("-999999999999.99"),
        '{"amount":"1000000000000.00"}': None,
        ' {"amount":"1.00"}': None,
        'x\n{"amount":"1.00"}': None,
        '{"amount":"1.5"}': None,
        '{"amount":"١.٠٠"}': None,
        None: None,
    }
    assert apply(payloads.amount, cases) == [*cases.values()]


def test_account_validation_requires_full_match(apply):
    payload = lit('{"amount":"1.00"}')
    accounts = ["account-1", "account-1\n", "Account-1", "account-", ""]
    results = apply(
        lambda account: payloads.validation_result(account, payload), accounts
    )
    assert results == ["ok", "bad_account", "bad_account", "bad_account", "no_account"]


def test_processed_payload_uses_full_unicode_uppercasing(apply):
    texts = ["straße", "ﬁn", "ıi", "ǆ", "ŉ", "ς", ""]
    processed_ts = timestamp_micros(lit(1999))
    formatted = apply(
        lambda text: payloads.format_processed_payload(text, processed_ts), texts
    )
    assert formatted == [f"{text.upper()} | processed at 1" for text in texts]


def test_utf8_decoding_replaces_each_maximal_ill_formed_subpart(apply):
    boundary_bytes = bytes.fromhex("00 41 80 8f 9f a0 bb bf c0 c2 e0 ed ef f0 f4 f5")
    data = [
        bytes(row) for size in range(5) for row in product(boundary_bytes, repeat=size)
    ]
    decoded = apply(
        lambda b: struct(wire.to_text(b), wire.is_valid_utf8(b)), data, "binary"
    )
    texts = [raw.decode(errors="replace") for raw in data]
    expected = [(text, text.encode() == raw) for text, raw in zip(texts, data)]
    assert [tuple(row.values()) for row in decoded] == expected


def test_timestamps_are_floored_in_utc_including_before_epoch(apply):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    starts = apply(
        lambda ts: times.period_start(ts, times.HOUR), timestamps, "timestamp"
    )
    assert starts == [ts.replace(minute=0) for ts in timestamps]
    assert apply(times.utc_date, timestamps, "timestamp") == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]
