"""The directory containing a job's state tables."""

from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sluice.sources.tables import Table


@dataclass(frozen=True)
class StateFolder:
    """A job's state directory, or a subdirectory such as ``state / "backlog"``."""

    spark: SparkSession
    path: str
    _work_tables: list[Table] = field(default_factory=list)

    def __truediv__(self, name: str) -> "StateFolder":
        return replace(self, path=f"{self.path}/{name}")

    def table(self, name: str, schema: str | StructType) -> Table:
        """Return a state table that persists across batches."""
        return Table(self.spark, f"{self.path}/{name}", schema)

    def work_table(self, name: str, schema: str | StructType) -> Table:
        """Register and return a table for intermediate results reused by a batch or its retries."""
        self._work_tables.append(self.table(name, schema))
        return self._work_tables[-1]

    def clear_work(self) -> None:
        """Delete this run's data from all of the job's work tables. Call after a batch completes."""
        for table in self._work_tables:
            table.discard_own(keep=[])
