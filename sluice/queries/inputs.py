"""Input logs in a data folder, each stored as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.control import Control
from sluice.plans.scratch import create_scratch_folder
from sluice.sources import schemas
from sluice.streaming.job import Locations

LOG_SCHEMAS = {
    "txn_log": schemas.TRANSACTIONS,
    "flag_log": schemas.CONTROL,
    "account_flags": schemas.ACCOUNT_FLAGS,
    "wire_records": schemas.WIRE_RECORDS,
    "buffer_log": schemas.TRANSACTIONS,
    "envelope_log": schemas.ENVELOPES,
    "store_changelog": schemas.STORE_CHANGES,
    "backlog_dumps": schemas.BACKLOG_DUMPS,
    "sink_log": schemas.TRANSACTIONS,
    "payment_rows": schemas.PAYMENTS,
    "saved_positions": schemas.SAVED_POSITIONS,
}

# Cutoff timestamps for queries that stop early, load incrementally or report as of a past time.
FIRST_CUTOFF = datetime(2025, 3, 10, 12, tzinfo=UTC)
SECOND_CUTOFF = datetime(2025, 3, 16, 15, tzinfo=UTC)

# The consumer whose saved offsets the queries resume from.
READER = "relay"


class Inputs:
    """Access to a data folder's logs by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(LOG_SCHEMAS[name]).parquet(self.path(name))

    def traffic(self) -> tuple[DataFrame, Control]:
        """Return the transaction log and its global control flag."""
        return self.read("txn_log"), Control(self.read("flag_log"))

    def locations(self, input: str = "txn_log", control: str = "flag_log") -> Locations:
        """Build job locations for the named logs, with new scratch folders for output and state."""
        scratch_dir = create_scratch_folder(self._spark)
        return Locations(
            input=self.path(input),
            control=self.path(control),
            output=f"{scratch_dir}/output",
            state=f"{scratch_dir}/state",
        )
