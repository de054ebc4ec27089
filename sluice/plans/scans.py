"""Running aggregates and lag/lead expressions for ``Ordered.scan``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    when,
)


@dataclass(frozen=True)
class ScanAggregator:
    """An associative aggregation over ordered rows, which can be computed block by block.

    ``others`` aggregates a column over a window that excludes the current row, ``summary``
    aggregates a value over a block given its sort key, and ``combine`` merges two partial results,
    taking the one nearer to the current row first.
    """

    others: Callable[[str, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    counts_copies: bool = False


@dataclass(frozen=True)
class Scan:
    """An input expression and its aggregator. ``default`` replaces a null result."""

    value: Column
    fold: ScanAggregator
    includes_row: bool = True
    default: Column | None = None


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _make_aggregator(
    aggregate: Callable, combine: Callable, counts_copies: bool = False
) -> ScanAggregator:
    return ScanAggregator(
        others=lambda name, window: aggregate(name).over(_preceding_rows(window)),
        summary=lambda value, sort_key: aggregate(value),
        combine=combine,
        counts_copies=counts_copies,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


_SUM = _make_aggregator(F.sum, _null_safe_add, counts_copies=True)
_MAX = _make_aggregator(F.max, greatest)
_MIN = _make_aggregator(F.min, least)
_LAST = ScanAggregator(
    others=lambda name, window: last(name, ignorenulls=True).over(
        _preceding_rows(window)
    ),
    summary=lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    combine=coalesce,
)
# An unbounded following frame would be rescanned for every row; `lead` runs in linear time.
_NEXT = ScanAggregator(
    others=lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
    summary=lambda value, sort_key: min_by(value, when(value.isNotNull(), sort_key)),
    combine=coalesce,
)


def position() -> Scan:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def running_sum(value: Column) -> Scan:
    """Compute the sum up to and including the current row, treating nulls as 0."""
    return Scan(value, _SUM)


def running_max(value: Column) -> Scan:
    """Compute the maximum up to and including the current row."""
    return Scan(value, _MAX)


def running_min(value: Column) -> Scan:
    """Compute the minimum up to and including the current row."""
    return Scan(value, _MIN)


def latest(value: Column) -> Scan:
    """Forward-fill: take the last non-null value at or before the current row."""
    return Scan(value, _LAST)


def previous(value: Column, default: Column | None = None) -> Scan:
    """Take the last non-null value strictly before the current row."""
    return Scan(value, _LAST, includes_row=False, default=default)


def upcoming(value: Column) -> Scan:
    """Backward-fill: take the first non-null value at or after the current row."""
    return Scan(value, _NEXT)


def following(value: Column) -> Scan:
    """Take the first non-null value strictly after the current row."""
    return Scan(value, _NEXT, includes_row=False)
