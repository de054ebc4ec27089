"""Jobs that write or read an output topic: topic-to-topic gates, a producer and a consumer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.types import StructType

from sluice.functions.flags import MatchRule, contains
from sluice.operators.control import GATE_KEY, Control
from sluice.operators.gate import LEVEL, ReleasePolicy
from sluice.operators.records import as_control, as_transactions, decode, encode
from sluice.operators.sequencing import advance_positions, assign_next_seq
from sluice.plans.ordered import order_within_groups
from sluice.sources import schemas
from sluice.sources.broker import Broker, Topics, from_kafka, stream_wire_records
from sluice.sources.logs import stream_log, stream_decoded_log
from sluice.sources.tables import Table
from sluice.state.folder import StateFolder
from sluice.state.progress import Cursor
from sluice.state.steps import POSITION_COL
from sluice.streaming.gate import ArrivalGateJob, GateJob, WallClockGateJob
from sluice.streaming.job import Locations, StreamJob, TwoStreamJob

RELEASE_ORDER = ("release_seq", "emit_pos")

_SENT_SCHEMA = f"{schemas.WIRE_RECORDS}, source_seq bigint"


class _Outbox:
    """Assign output topic sequence numbers to records and persist them before sending any."""

    def __init__(
        self, log: Table, state: StateFolder, broker: Broker | None, topic: str
    ):
        self._log = log
        self._ends = state.table("output_ends", schemas.POSITIONS)
        self._broker = broker
        self._topic = topic

    def post(self, records: DataFrame, order: Sequence[str], batch_id: int) -> None:
        end_positions = self._ends.read(before=batch_id)
        with_topic = records.withColumns(
            {"source_seq": col("seq"), "topic": lit(self._topic)}
        )
        sequenced = assign_next_seq(
            order_within_groups(with_topic, ["shard"], order), end_positions
        )
        written = self._log.append(encode(sequenced), batch_id)
        self._ends.replace(advance_positions(end_positions, written), batch_id)
        if self._broker:
            self._broker.send(written)


class SendJob(StreamJob):
    """Store any gate's output as a topic's wire records, and publish them if a broker is set.

    ``value`` is the column to send and ``order`` lists the numeric sort columns within a shard. The
    defaults suit the holding gates; the drop and buffer gates use ``out_value`` ordered by ``seq``.
    A record's timestamp is its ``out_ts``, falling back to ``ts`` and then to the send time.
    """

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        broker: Broker | None = None,
        topics: Topics = Topics(),
        value: str = "payload",
        order: Sequence[str] = RELEASE_ORDER,
    ):
        super().__init__(spark, at)
        ordering_fields = ", ".join(
            f"{name} bigint" for name in dict.fromkeys(["shard", "seq", *order])
        )
        self.input_schema = f"{ordering_fields}, account string, {value} string"
        self.output = Table(spark, at.output, _SENT_SCHEMA)
        self._outbox = _Outbox(self.output, self.state, broker, topics.output)
        self._value = value
        self._order = order

    def source(self) -> DataFrame:
        schema = f"{self.input_schema}, out_ts timestamp, ts timestamp"
        return stream_log(self.spark, self.at.input, schema, optional=["out_ts", "ts"])

    def place(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(POSITION_COL, col(self._order[0]))

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        ts = coalesce("out_ts", "ts", current_timestamp())
        records = batch_df.withColumns({"payload": col(self._value), "ts": ts})
        self._outbox.post(records, self._order, batch_id)


class ConsumeJob(StreamJob):
    """Consume an output topic into a deduplicated table, keeping each record's ``seq`` and ``ts``.

    Delivery is at-least-once, so a message may duplicate any earlier one. Messages are read from
    the ``broker`` if set, otherwise from the input directory. ``first_offset`` is the topic offset
    of a record's first occurrence.
    """

    input_schema = schemas.MESSAGES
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
        self.output = Table(
            spark, at.output, f"{schemas.TRANSACTIONS}, first_offset bigint"
        )
        self._cursor = Cursor(
            self.state / "cursor", any_order=True, history=self.output
        )

    def source(self) -> DataFrame:
        if self.broker:
            return from_kafka(
                self.broker.messages(self.spark, self.topics.output), "offset"
            )
        return from_kafka(super().source(), "offset")

    def place(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(POSITION_COL, col("offset"))

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = as_transactions(decode(self._cursor.advance(batch_df, batch_id)))
        by_record = messages.groupBy(*self.output.schema.names[:-1])
        self.output.append(
            by_record.agg(F.min("offset").alias("first_offset")), batch_id
        )


class _Relay(TwoStreamJob, GateJob):
    """A gate that assigns output topic sequence numbers to the records it releases.

    Output, backlog and read positions are committed under the same batch ID, so the output table
    contains each record exactly once. If a ``broker`` is set, the topics are read from it and each
    batch is published to it after being stored.
    """

    output_schema = _SENT_SCHEMA
    reads_broker = True

    def __init__(
        self,
        spark: SparkSession,
        at: Locations,
        broker: Broker | None = None,
        topics: Topics = Topics(),
        policy: ReleasePolicy = LEVEL,
        flag_key: str = GATE_KEY,
        rule: MatchRule = contains,
    ):
        super().__init__(spark, at, policy, flag_key, rule)
        self.broker = broker
        self.topics = topics
        self._released = self.state.work_table("released", GateJob.output_schema)
        self._outbox = _Outbox(self.output, self.state, broker, topics.output)

    def source(self) -> DataFrame:
        wire_records = stream_wire_records(
            self.spark, self.broker or self.at.input, self.topics
        )
        records = as_control(as_transactions(decode(wire_records)))
        is_control = (col("topic") == self.topics.control) & (
            col("flag_key") == self.flag_key
        )
        relevant = records.where((col("topic") == self.topics.input) | is_control)
        merged = relevant.withColumn("is_control", is_control)
        return merged.select(*StructType.fromDDL(self.merged_schema).names)

    def _relay(self, transactions: DataFrame, control: Control, batch_id: int) -> None:
        super()._relay(transactions, control, batch_id)
        released = self._released.read_batches([batch_id]).withColumnRenamed(
            "out_ts", "ts"
        )
        was_held = col("seq") != col("release_seq")
        self._outbox.post(
            released.withColumn("was_held", was_held), RELEASE_ORDER, batch_id
        )


class RelayJob(_Relay, ArrivalGateJob):
    """Run the arrival gate between topics; the output is independent of processing time.

    Topics are read from the ``broker``. Without one, the input is a log of both topics' wire records.
    """

    reads_control = False


class LiveRelayJob(_Relay, WallClockGateJob):
    """Gate records between topics on the current flag; replays get wall-clock timestamps.

    Topics are read from the ``broker``. Without one, input and control are two directories with
    text or binary keys and values, or the input alone is a log of both topics' wire records.
    """

    output_schema = f"{_SENT_SCHEMA}, was_held boolean"

    def source(self) -> DataFrame:
        if self.broker or not self.at.control:
            return super().source()
        return self.merge(
            stream_decoded_log(self.spark, self.at.input, self.input_schema),
            stream_decoded_log(self.spark, self.at.control, self.control_schema),
        )

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        transactions, updates = self.split(batch_df)
        self._relay(transactions, self.control(batch_id, updates), batch_id)
