"""Kafka source and sink for wire records. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    replace,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from sluice.sources import schemas
from sluice.sources.logs import stream_log


@dataclass(frozen=True)
class Topics:
    """The names of a gate's three topics."""

    input: str = "input"
    control: str = "control"
    output: str = "output"


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster, configured by connector ``options`` such as ``kafka.bootstrap.servers``."""

    # Excluded from the repr because the options may contain credentials.
    options: Mapping[str, str] = field(repr=False)

    def messages(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream committed messages, by default from the earliest offset if not checkpointed."""
        defaults = {
            "startingOffsets": "earliest",
            "kafka.isolation.level": "read_committed",
        }
        reader = spark.readStream.format("kafka").options(
            **{**defaults, **self.options}
        )
        return reader.options(subscribe=",".join(topics), includeHeaders=True).load()

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the topics' messages as wire records."""
        return from_kafka(self.messages(spark, *topics))

    def send(self, wire_records: DataFrame) -> None:
        """Produce records at least once; consumers deduplicate on the ``seq`` header."""
        to_kafka(wire_records).write.format("kafka").options(**self.options).save()


def stream_wire_records(
    spark: SparkSession, source: Broker | str, topics: Topics
) -> DataFrame:
    """Stream wire records from a broker's input and control topics, or from a Parquet log."""
    if isinstance(source, str):
        return stream_log(spark, source, schemas.WIRE_RECORDS)
    return source.stream(spark, topics.input, topics.control)


def from_kafka(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert Kafka messages to wire records, passing through ``extra_cols``.

    Messages produced by this library carry ``seq`` and ``ts`` in headers, so resends can be
    deduplicated. Other messages fall back to the Kafka offset and timestamp. A partition must not
    mix the two kinds.
    """
    if "headers" not in messages.columns:
        messages = messages.withColumn("headers", lit(None).cast(schemas.HEADERS))
    sent_at = timestamp_micros(
        (_header("ts").try_cast("decimal(19, 3)") * 1000).cast("bigint")
    )
    return messages.select(
        "topic",
        col("partition").cast("bigint").alias("shard"),
        coalesce(_header("seq").try_cast("bigint"), "offset").alias("seq"),
        coalesce(sent_at, "timestamp").alias("ts"),
        col("key").alias("key_bytes"),
        col("value").alias("value_bytes"),
        *extra_cols,
    )


def to_kafka(wire_records: DataFrame) -> DataFrame:
    """Convert wire records to the Kafka sink schema.

    Kafka only preserves order within a partition per producer, so each shard gets its own task.
    """
    partition = col("shard").cast("int")
    num_partitions = (wire_records.agg(F.max(partition)).first()[0] or 0) + 1
    sorted_df = wire_records.repartitionById(
        num_partitions, partition
    ).sortWithinPartitions("seq")
    return to_messages(sorted_df).withColumn("partition", col("partition").cast("int"))


def to_messages(wire_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert wire records to messages with ``seq`` and ``ts`` (epoch milliseconds) headers."""
    millis = (
        (unix_micros("ts").cast("decimal(19)") / 1000)
        .cast("decimal(19, 3)")
        .cast("string")
    )
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in {
            "seq": col("seq"),
            "ts": replace(millis, lit(".000")),
        }.items()
    ]
    return wire_records.select(
        "topic",
        col("shard").alias("partition"),
        col("key_bytes").alias("key"),
        col("value_bytes").alias("value"),
        array(*headers).alias("headers"),
        *extra_cols,
    )


def _header(name: str) -> Column:
    matches = F.filter("headers", lambda header: header.key == name)
    return try_element_at(matches, lit(-1)).value.cast("string")
