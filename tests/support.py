"""Helpers for building test data and collecting results."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.operators.control import Control
from sluice.sources import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)


def at_second(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def record(
    seq: int, account: str | None = "a", payload: str | None = "p", **changes
) -> dict:
    """Build a transaction in shard 0, timestamped ``seq`` seconds after ``START``."""
    defaults = {
        "shard": 0,
        "seq": seq,
        "ts": at_second(seq),
        "account": account,
        "payload": payload,
    }
    return defaults | changes


def update(seq: int, flag: str | None, **changes) -> dict:
    """Build a global flag update, timestamped ``seq`` seconds after ``START``."""
    return {
        "seq": seq,
        "ts": at_second(seq),
        "flag_key": "gate",
        "flag": flag,
    } | changes


def make_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema))


def transactions(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, list(rows), schemas.TRANSACTIONS)


def control(spark: SparkSession, *rows: dict) -> Control:
    return Control(make_dataframe(spark, list(rows), schemas.CONTROL))


def write_log(rows: list[dict], schema: str, path: str | Path) -> str:
    """Write rows to a single Parquet file and return its path."""
    pq.write_table(_table(rows, schema), path)
    return str(path)


def _table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as tuples or as scalars for a single column."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently on the ``name`` of each selected test using the requesting fixture.

    On small inputs, single-threaded query planning dominates, so concurrent runs are much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)
