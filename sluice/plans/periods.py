"""An as-of join that avoids shuffling the records when the history is small enough to broadcast.

Each update has a validity period. Time is divided into about as many bins as there are periods,
and each period is replicated to every bin it overlaps. A hash join on the bin then leaves only a
few candidate periods to check per record.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    octet_length,
    struct,
    to_json,
    unix_micros,
)

from sluice.plans.joins import MAX_BROADCAST_BYTES, collect_if_small

MAX_PERIODS_PER_SLOT = 1000

_MAX_TIMESTAMP = 2**63 - 1


@dataclass(frozen=True)
class _Slots:
    """Equal-width time bins, in microseconds. The first and last bins are open-ended."""

    first: int = 0
    last: int = 0
    width: int = 1

    @classmethod
    def around(cls, timestamps: list[int]) -> "_Slots":
        """Fit bins to ascending timestamps, clamping the range so outliers do not widen them."""
        if not timestamps:
            return cls()
        p10 = timestamps[len(timestamps) // 10]
        p90 = timestamps[len(timestamps) * 9 // 10]
        first = max(timestamps[0], 2 * p10 - p90)
        last = min(timestamps[-1], 2 * p90 - p10)
        return cls(first, last, (last - first) // len(timestamps) + 1)

    def of(self, timestamp: int) -> int:
        return (min(max(timestamp, self.first), self.last) - self.first) // self.width

    def of_sql(self, ts_sql: str) -> str:
        clamped = f"least(greatest({ts_sql}, {self.first}), {self.last})"
        return f"({clamped} - {self.first}) div {self.width}"


def join_periods(
    records: DataFrame, updates: DataFrame, ts_col: str
) -> DataFrame | None:
    """Join each record to the update in effect at ``ts_col``.

    Return None if the history is too large to broadcast or a bin has too many periods.
    """
    value_cols = updates.drop("ts", "seq").columns
    row_size = octet_length(to_json(struct(*value_cols))).alias("_size")
    history = collect_if_small(
        updates.select(unix_micros("ts").alias("_from"), "seq", row_size, *value_cols)
    )
    if history is None:
        return None

    history = history.sort_by([("_from", "ascending"), ("seq", "ascending")])
    starts = history["_from"].to_pylist()
    row_sizes = history["_size"].to_pylist()
    bins = _Slots.around(starts)
    entries = [
        (update_idx, bin_id, end)
        for update_idx, (start, end) in enumerate(pairwise([*starts, _MAX_TIMESTAMP]))
        if start < end
        for bin_id in range(bins.of(start), bins.of(end) + 1)
    ]
    max_bin_size = max(Counter(bin_id for _, bin_id, _ in entries).values(), default=0)
    total_bytes = sum(row_sizes[update_idx] for update_idx, _, _ in entries)
    if max_bin_size > MAX_PERIODS_PER_SLOT or total_bytes > MAX_BROADCAST_BYTES:
        return None

    indices, bin_ids, ends = (
        pa.array([row[i] for row in entries], pa.int64()) for i in range(3)
    )
    replicated = history.select(["_from", *value_cols]).take(indices)
    periods = records.sparkSession.createDataFrame(
        replicated.append_column("_slot", bin_ids).append_column("_until", ends)
    )
    ts_sql = f"unix_micros({ts_col})"
    in_period = expr(
        f"_slot = {bins.of_sql(ts_sql)} AND _from <= {ts_sql} AND {ts_sql} < _until"
    )
    return records.join(broadcast(periods), in_period, "left").drop(
        "_slot", "_from", "_until"
    )
