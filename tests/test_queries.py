"""Compare each query that has reference SQL with DuckDB on sample, edge case and empty logs."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from sluice.plans.sampling import SMALL_INPUT_ROWS_KEY
from sluice.queries.catalog import get_all_queries, get_reference_sql
from tests.awkward import EdgeCaseGenerator, write_dataset
from tests.oracle import assert_matches_sql
from tests.support import side_by_side

QUERIES_WITH_SQL = {
    name: (query, get_reference_sql(query))
    for name, query in get_all_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(
    request, spark, sample_data, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    if request.param == "sample":
        data_dir = str(sample_data / "sf0.01")
    else:
        logs = EdgeCaseGenerator(seed=1).logs(900) if request.param == "awkward" else {}
        data_dir = write_dataset(logs, tmp_path_factory.mktemp(request.param))
    # Lower the threshold so the queries use their large-input plans.
    spark.conf.set(SMALL_INPUT_ROWS_KEY, "20")

    def compare(name: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with side_by_side(request, compare) as futures:
        yield futures
    spark.conf.unset(SMALL_INPUT_ROWS_KEY)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
