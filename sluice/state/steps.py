"""Split a micro-batch into bounded steps along the ordering that a job depends on.

File boundaries do not reflect that ordering: each writer task may hold a slice of every shard, and
files from two logs cover different time ranges. A micro-batch therefore always reads all available
input, and the limit splits it by row. The result matches the unsplit batch for any file layout.

Rows are staged in one partition per step, so each step reads only its own. If a job already stores
its input and there are few steps, it is cheaper to filter the micro-batch once per step.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    percentile_approx,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from sluice.plans.search import with_rank
from sluice.sources.files import Folder
from sluice.sources.tables import Table
from sluice.state.folder import StateFolder

# ID of the step that flushes a job at the end of its input.
FINAL_BATCH = 2**31 - 1

# Column used to split rows into steps. Equal positions share a step, and nulls go in the first.
POSITION_COL = "_place"

# Staging the rows costs about as much as scanning them this many times.
_MAX_UNSTAGED_STEPS = 3

# A high-water mark cannot store negative values, so positions are stored as offsets from this.
_MIN_POSITION = -(2**63)


@dataclass(frozen=True)
class StepLimit:
    """Approximate step size limit: the row count of ``max_files`` files, or ``max_rows``."""

    max_files: int | None = None
    max_rows: int | None = None

    def steps_for(self, df: DataFrame) -> int:
        if not self.max_files:
            return -(-df.count() // self.max_rows) if self.max_rows else 1
        files = df.select(input_file_name().alias("file"))
        counts = files.agg(count_distinct("file"), count("*")).first()
        return max(
            -(-n // limit)
            for n, limit in zip(counts, (self.max_files, self.max_rows))
            if limit
        )


class StepPlanner:
    """Assigns step IDs from 0 and persists the plan so that a retry runs the same steps."""

    def __init__(self, state: StateFolder, stores_input: bool = False):
        self._state = state
        self._max_unstaged = _MAX_UNSTAGED_STEPS if stores_input else 1
        self._plan, self._done, self._last = (
            _HighWaterMark(state, name) for name in ("plan", "done", "last")
        )

    def end_with(self, batch_id: int) -> None:
        """Mark this micro-batch as the end of the input, making its last step the final one."""
        if not self._last.get():
            self._last.set(batch_id)

    def has_taken_the_last(self) -> bool:
        return self._plan.get()[:1] == self._last.get()

    def of(
        self,
        batch_df: DataFrame,
        batch_id: int,
        limit: StepLimit,
        with_position: Callable[[DataFrame], DataFrame],
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield the rows and ID of each pending step of a micro-batch."""
        if (batch_id,) > (self._last.get() or (batch_id,)):
            raise RuntimeError("the job was finished and takes no more input")
        schema = StructType([*batch_df.schema, StructField("step", IntegerType())])
        staging_table = Table(
            self._state.spark, f"{self._state.path}/input", schema, ["step"]
        )
        planned_batch_id, first_step_id, num_steps, *offsets = self._plan.get() or (
            -1,
            batch_id,
            0,
        )
        if planned_batch_id != batch_id:
            target_steps = limit.steps_for(batch_df)
            boundaries = (
                _compute_step_boundaries(with_position(batch_df), target_steps)
                if target_steps > 1
                else []
            )
            if len(boundaries) >= self._max_unstaged:
                staging_table.append(
                    _with_step(with_position(batch_df), boundaries), batch_id
                )
            offsets = (
                []
                if staging_table.has(batch_id)
                else [boundary - _MIN_POSITION for boundary in boundaries]
            )
            first_step_id = first_step_id + num_steps
            num_steps = len(self._parts(staging_table, batch_id)) or len(offsets) + 1
            self._plan.set(batch_id, first_step_id, num_steps, *offsets)

        step_ids = [*range(first_step_id, first_step_id + num_steps)]
        if self._last.get() == (batch_id,):
            step_ids[-1] = FINAL_BATCH
        if num_steps == 1:
            yield batch_df, step_ids[0]
        else:
            partition_paths = self._parts(staging_table, batch_id)
            for step_index, step_id in enumerate(step_ids):
                if (step_id,) <= self._done.get():
                    continue
                if offsets:
                    assigned_df = _with_step(
                        with_position(batch_df),
                        [offset + _MIN_POSITION for offset in offsets],
                    )
                    yield assigned_df.where(col("step") == step_index).select(
                        *batch_df.columns
                    ), step_id
                else:
                    reader = self._state.spark.read.schema(batch_df.schema)
                    yield reader.parquet(partition_paths[step_index]), step_id
                self._done.set(step_id)
        staging_table.discard_own(keep=[])

    def _parts(self, staging_table: Table, batch_id: int) -> list[str]:
        paths = Folder(self._state.spark, staging_table.batch_path(batch_id)).glob(
            "step=*"
        )
        return sorted(paths, key=lambda path: int(path.rpartition("=")[2]))


class _HighWaterMark:
    """A monotonically increasing tuple of integers, stored in the name of an empty marker file."""

    def __init__(self, state: StateFolder, name: str):
        self._folder = Folder(state.spark, state.path)
        self._name = name
        self._written_here: Folder | None = None

    def get(self) -> tuple[int, ...]:
        names = (
            path.rpartition("/")[2] for path in self._folder.glob(f"{self._name}-*")
        )
        return max((tuple(map(int, name.split("-")[1:])) for name in names), default=())

    def set(self, *values: int) -> None:
        name = "-".join([self._name, *map(str, values)])
        self._folder.touch(name)
        if self._written_here:
            self._written_here.remove()
        self._written_here = self._folder / name


def _compute_step_boundaries(df: DataFrame, num_steps: int) -> list[int]:
    """Return the start position of each step after the first, such that no step is empty."""
    percentages = expr(
        f"array({', '.join(f'{step / num_steps:.12f}D' for step in range(1, num_steps))})"
    )
    quantiles = percentile_approx(
        POSITION_COL, percentages, max(10_000, 10 * num_steps)
    )
    upper_bounds, max_position = df.agg(quantiles, F.max(POSITION_COL)).first()
    return sorted({bound + 1 for bound in upper_bounds or [] if bound < max_position})


def _with_step(df: DataFrame, boundaries: list[int]) -> DataFrame:
    return with_rank(df, "step", col(POSITION_COL), [*map(str, boundaries)])
