"""Row counts and samples for estimating data distribution. They affect plans, never results."""

from collections import Counter
from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

# Inputs with at most this many rows are too small to benefit from skew handling.
SMALL_INPUT_ROWS_KEY = "spark.sluice.smallInputRows"
DEFAULT_SMALL_INPUT_ROWS = 100_000

# Approximate upper limit on rows per task.
MAX_TASK_ROWS_KEY = "spark.sluice.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 20_000_000

MAX_TASKS = 50_000
MAX_SAMPLES = 400_000
SAMPLES_PER_TASK = 100
MIN_HOT_SAMPLES = 8

_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


@dataclass(frozen=True)
class TableStats:
    """A table's row count and target number of tasks."""

    rows: int
    tasks: int
    fits_one_task: bool

    @property
    def samples(self) -> int:
        return min(SAMPLES_PER_TASK * self.tasks, MAX_SAMPLES, self.rows)

    @property
    def hot_samples(self) -> int:
        """Hot key threshold: a quarter of one task's samples, with a minimum to limit noise."""
        return max(self.samples // self.tasks // 4, MIN_HOT_SAMPLES)

    def sample(self, df: DataFrame) -> DataFrame:
        """Sample about ``samples`` rows of the table, or the same fraction of a derived table."""
        return df.sample(self.samples / self.rows, seed=0)

    def hot[Key: Hashable](self, sampled_keys: Iterable[Key]) -> set[Key]:
        """Return the sampled keys that have too many rows to send to a single task."""
        return {
            key
            for key, count in Counter(sampled_keys).items()
            if count >= self.hot_samples
        }


def compute_table_stats(source: DataFrame) -> TableStats:
    """Count a stored table's rows, caching the count, and choose a number of tasks.

    The task count is the session's shuffle partition count, adjusted for the size of the table.
    """
    if source not in _row_count_cache:
        _row_count_cache[source] = source.count()
    conf = source.sparkSession.conf
    num_rows = _row_count_cache[source]
    small_input_rows = int(
        conf.get(SMALL_INPUT_ROWS_KEY, str(DEFAULT_SMALL_INPUT_ROWS))
    )
    if num_rows <= small_input_rows:
        return TableStats(num_rows, tasks=1, fits_one_task=True)
    max_task_rows = int(conf.get(MAX_TASK_ROWS_KEY, str(DEFAULT_MAX_TASK_ROWS)))
    base_tasks = min(
        int(conf.get("spark.sql.shuffle.partitions")), 4 * num_rows // small_input_rows
    )
    return TableStats(
        num_rows,
        min(max(base_tasks, num_rows // max_task_rows + 1), MAX_TASKS),
        num_rows <= max_task_rows,
    )
