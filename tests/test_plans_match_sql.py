"""Every plan with a reference SQL query matches the result of that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import SMALL_SLICE_CONF, assert_same_rows, run_sql
from wattledger.cli import PLANS

SQL_BY_PLAN = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


def plan_futures(spark, data_dir):
    """Run the plans concurrently, since a single plan leaves most cores idle on such small inputs."""

    def run(name):
        return PLANS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name) for name in SQL_BY_PLAN}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def example_results(spark, small_dir):
    yield from plan_futures(spark, small_dir)


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    session = spark.newSession()
    for name, value in SMALL_SLICE_CONF.items():
        session.conf.set(name, value)
    yield from plan_futures(session, odd_dir)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    yield from plan_futures(spark, empty_dir)


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_matches_sql_on_example_fleet(example_results, small_dir, name):
    assert_same_rows(
        example_results[name].result(), run_sql(small_dir, SQL_BY_PLAN[name])
    )


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_matches_sql_on_edge_cases_with_hot_keys_split(odd_results, odd_dir, name):
    expected = run_sql(odd_dir, SQL_BY_PLAN[name])
    assert expected.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_matches_sql_on_empty_tables(empty_results, empty_dir, name):
    assert_same_rows(
        empty_results[name].result(), run_sql(empty_dir, SQL_BY_PLAN[name])
    )
