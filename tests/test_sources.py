"""Tests for reading logs, writing tables and converting to and from the Kafka schema."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from sluice.sources import schemas
from sluice.sources.broker import Broker, from_kafka, to_kafka
from sluice.sources.logs import (
    SchemaMismatchError,
    read_control,
    read_transactions,
    stream_log,
)
from sluice.sources.tables import KeyedTable, Table, load, save
from tests.support import (
    collect_dicts,
    make_dataframe,
    record,
    at_second,
    transactions,
    values,
    write_log,
)


@pytest.mark.parametrize(
    "payload, complaint",
    [
        ("body string", "payload should be string but is missing"),
        ("payload binary", "is binary"),
    ],
)
def test_rejects_log_with_mismatched_schema(spark, tmp_path, payload, complaint):
    schema = schemas.TRANSACTIONS.replace("payload string", payload)
    path = write_log([record(1)], schema, tmp_path / "log.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_transactions(spark, path)
    with pytest.raises(SchemaMismatchError, match=complaint):
        stream_log(spark, path, schemas.TRANSACTIONS)


def test_accepts_narrower_integers_and_timestamp_ntz(spark, tmp_path):
    schema = "shard int, seq int, ts timestamp_ntz, account string, payload string, extra string"
    path = write_log([record(1)], schema, tmp_path / "log.parquet")
    assert collect_dicts(read_transactions(spark, path)) == [record(1)]


def test_reads_empty_directory_as_empty_log(spark, tmp_path):
    assert read_control(spark, str(tmp_path)).isEmpty()
    assert read_transactions(spark, str(tmp_path)).isEmpty()


def test_reads_log_partitioned_by_shard(spark, tmp_path):
    rows = [record(1, shard=-1), record(2, shard=2**40)]
    save(transactions(spark, *rows), str(tmp_path), partition_by=["shard"])
    assert collect_dicts(read_transactions(spark, str(tmp_path)).orderBy("seq")) == rows


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    table.append(spark.range(2), 0)
    assert values(table.append(spark.range(9), 0), "id") == [0, 1]
    table.append(spark.range(5, 6))
    assert (
        values(table.read(), "id")
        == values(spark.read.parquet(table.path), "id")
        == [0, 1, 5]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    save(spark.range(2), str(tmp_path))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        save(failing_df, str(tmp_path))
    assert values(load(spark, str(tmp_path)), "id") == [0, 1]


def test_replace_retains_previous_version_and_versions_from_earlier_runs(
    spark, tmp_path
):
    save(spark.range(1), str(tmp_path))
    table = Table(spark, tmp_path, "id bigint")
    for version in (1, 2, 3):
        table.replace(spark.range(version, version + 1))
    assert table.batches() == [0, 2, 3]
    assert values(table.read(), "id") == values(load(spark, table.path), "id") == [3]
    assert values(table.read(before=3), "id") == [2]


def test_merge_upserts_and_deletes_across_compaction(spark, tmp_path):
    schema, expected = "key string, value bigint", {}
    table = KeyedTable(
        spark, tmp_path, schema, ["key"], col("value").isNull(), compact_after=2
    )
    for changes in [
        {"a": 1, None: 2, "c": 3},
        {"a": None},
        {None: 4, "c": None},
        {"a": 5},
    ]:
        table.merge(
            make_dataframe(
                spark, [{"key": k, "value": v} for k, v in changes.items()], schema
            )
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(values(table.read(), "key", "value")) == expected
    assert table.live_batches() == [2, 3]


def test_broker_messages_map_to_wire_records_and_back(spark):
    metadata_schema = "topic string, partition int, offset bigint"
    schema = f"key binary, value binary, {metadata_schema}, timestamp timestamp"
    message = {
        "key": b"k",
        "value": None,
        "topic": "t",
        "partition": 3,
        "timestamp": at_second(1),
    }
    wire_df = from_kafka(
        make_dataframe(
            spark, [message | {"offset": offset} for offset in (10, 9)], schema
        )
    )
    assert wire_df.dtypes == make_dataframe(spark, [], schemas.WIRE_RECORDS).dtypes

    kafka_rows = collect_dicts(to_kafka(wire_df))
    headers = [
        {header["key"]: header["value"] for header in row.pop("headers")}
        for row in kafka_rows
    ]
    assert headers == [{"seq": seq, "ts": b"1740960001000"} for seq in (b"9", b"10")]
    assert (
        kafka_rows == [{"topic": "t", "partition": 3, "key": b"k", "value": None}] * 2
    )


def test_to_kafka_uses_one_task_per_shard(spark):
    wire_df = make_dataframe(
        spark, [record(seq, shard=seq % 6) for seq in range(30)], schemas.WIRE_RECORDS
    )
    tasks_df = to_kafka(wire_df).select("partition", spark_partition_id().alias("task"))
    assert {*map(tuple, tasks_df.collect())} == {(shard, shard) for shard in range(6)}


def test_broker_repr_does_not_leak_credentials():
    # This is a dummy password.
    assert "secret" not in repr(Broker({"kafka.ssl.key.password": "secret"}))
