"""Streaming jobs that ingest, copy and compact logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window

from sluice.functions.payloads import byte_size
from sluice.operators.joins import latest_per_key
from sluice.operators.records import as_control, as_transactions, decode
from sluice.plans.scratch import materialize
from sluice.sources import schemas
from sluice.sources.broker import Broker, Topics, stream_wire_records
from sluice.sources.tables import KeyedTable, Table
from sluice.state.progress import Cursor
from sluice.state.steps import StepLimit
from sluice.streaming.job import UnorderedJob, Locations, StreamJob


class IngestJob(StreamJob):
    """Decode raw records into ``transactions`` and ``control`` tables under the output path.

    Reads from ``broker`` if given, otherwise from the input log. Records with invalid UTF-8 or an
    unknown topic are written unchanged to ``quarantine``. A control record's key is stored as both
    ``flag_key`` and ``account``, so the control table serves both global and per-account gates.
    """

    reads_broker = True

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        broker: Broker | None = None,
        topics: Topics = Topics(),
    ):
        super().__init__(spark, at)
        self.broker = broker
        self.topics = topics
        control_schema = f"{schemas.ACCOUNT_FLAGS}, flag_key string"
        self.transactions = Table(
            spark, f"{at.output}/transactions", schemas.TRANSACTIONS
        )
        self.control = Table(spark, f"{at.output}/control", control_schema)
        self.quarantine = Table(spark, f"{at.output}/quarantine", schemas.WIRE_RECORDS)
        self._cursor = Cursor(self.state / "cursor", "topic string, shard bigint")

    def source(self) -> DataFrame:
        return stream_wire_records(
            self.spark, self.broker or self.at.input, self.topics
        )

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        records = decode(self._cursor.advance(batch_df, batch_id).distinct())
        kind = when(col("well_formed"), self._kind()).otherwise("unknown")
        classified_df = materialize(
            records.select(*batch_df.columns, kind.alias("kind"))
        )
        decoded_df = as_control(as_transactions(decode(classified_df)))
        self.transactions.append(decoded_df.where("kind = 'transaction'"), batch_id)
        self.control.append(decoded_df.where("kind = 'control'"), batch_id)
        self.quarantine.append(classified_df.where("kind = 'unknown'"), batch_id)

    def landed(self) -> DataFrame:
        """Union all three tables as decoded records, with ``kind`` and ``well_formed`` columns."""

        def read_as_decoded(
            table: Table, topic: str, key_col: str, value_col: str
        ) -> DataFrame:
            renamed_df = table.read().withColumnsRenamed(
                {key_col: "record_key", value_col: "record_value"}
            )
            literal_cols = {"topic": lit(topic), "well_formed": lit(True)}
            return renamed_df.drop("account").withColumns(literal_cols)

        return (
            decode(self.quarantine.read())
            .drop("key_bytes", "value_bytes")
            .unionByName(
                read_as_decoded(
                    self.transactions, self.topics.input, "account", "payload"
                )
            )
            .unionByName(
                read_as_decoded(self.control, self.topics.control, "flag_key", "flag")
            )
            .withColumn("kind", self._kind())
        )

    def _kind(self) -> Column:
        return (
            when(col("topic") == self.topics.input, "transaction")
            .when(col("topic") == self.topics.control, "control")
            .otherwise("unknown")
        )


class FlagTableJob(StreamJob):
    """Upsert each account's latest flag into a table; a null flag deletes the account's row."""

    input_schema = schemas.ACCOUNT_FLAGS

    def __init__(self, spark: SparkSession, at: Locations):
        super().__init__(spark, at)
        self.output = KeyedTable(
            spark,
            at.output,
            self.input_schema,
            ["shard", "account"],
            col("flag").isNull(),
        )
        self._cursor = Cursor(self.state / "cursor")

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self._cursor.advance(batch_df, batch_id).where(
            col("account").isNotNull()
        )
        self.output.merge(latest_per_key(updates, self.output.key), batch_id)


class TapJob(UnorderedJob):
    """Write every row to ``audit`` and then forward it unchanged, including duplicates."""

    def __init__(self, spark: SparkSession, at: Locations):
        super().__init__(spark, at)
        self.audit = self.state.table("audit", self.input_schema)
        self.output = Table(spark, at.output, self.input_schema)

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(self.audit.append(batch_df, batch_id), batch_id)


class ControlTotalsJob(UnorderedJob):
    """Maintain hourly control totals for a log, such as an audit table, that arrives in any order.

    The streaming aggregation has no watermark, because late rows must always be counted.
    Its state is one row per shard and hour.
    """

    def __init__(self, spark: SparkSession, at: Locations):
        super().__init__(spark, at)
        schema = (
            "shard bigint, hour_start timestamp, received bigint, null_accounts bigint, "
            "null_payloads bigint, payload_bytes bigint, first_seq bigint, last_seq bigint"
        )
        self.output = KeyedTable(spark, at.output, schema, ["shard", "hour_start"])

    def source(self, max_files: int | None = None) -> DataFrame:
        return (
            super()
            .source(max_files)
            .groupBy("shard", window("ts", "1 hour"))
            .agg(
                count("*").alias("received"),
                count_if(col("account").isNull()).alias("null_accounts"),
                count_if(col("payload").isNull()).alias("null_payloads"),
                F.sum(byte_size(col("payload"))).alias("payload_bytes"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation: the state store needs it to commit, and a retried merge would skip it.
        totals = batch_df.withColumn("hour_start", col("window.start")).persist()
        try:
            totals.count()
            self.output.merge(totals, batch_id)
        finally:
            totals.unpersist()

    def _open(self, limit: StepLimit) -> tuple[DataFrame, StepLimit]:
        """Return the stream with no step limit, since aggregated totals do not need splitting."""
        return self.source(limit.max_files), StepLimit()
