"""Tests that every query handles empty input tables and preserves its output schema."""

from inspect import getmembers, isfunction, signature

import pytest

from eigenlens.queries import features, planes, reduction, runs, streams
from eigenlens.sources.tables import SCHEMAS
from tests.tables import copy_models, get_physical_plan, write_rows

QUERIES = [
    function
    for module in (features, planes, reduction, runs, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(signature(function).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, data_dir):
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(directory, name, [])
    copy_models(data_dir, directory)
    return str(directory)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    cross_joins = {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_physical_plan(result_df).split()
    )
    # Only the run configuration grid is a Cartesian product by definition.
    assert cross_joins == (
        {"BroadcastNestedLoopJoin"} if query is runs.run_grid_coverage else set()
    )
    assert not result_df.collect()


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if hasattr(query, "__wrapped__")]
)
def test_schema_is_preserved_when_model_cannot_be_fitted(
    spark, empty_dir, odd_dir, query
):
    assert query(spark, empty_dir).dtypes == query(spark, odd_dir).dtypes
