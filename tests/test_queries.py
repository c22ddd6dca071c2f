"""Test the catalogue queries against their reference SQL on ordinary, messy and empty data."""

import re
from pathlib import Path

import pytest

from tests.conftest import STRESS_SETTINGS, create_isolated_session
from tests.support import plain_sql
from tests.support.catalogue import started_early
from tests.support.compare import assert_tables_equal, run_reference_sql
from tillhouse.catalogue import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.definitions()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def _submit_queries(request, spark, landing_dir, settings):
    with started_early(
        request,
        lambda name: QUERIES[name](
            create_isolated_session(spark, settings), landing_dir
        ).toArrow(),
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def ordinary_results(request, spark, small_shop):
    yield from _submit_queries(request, spark, small_shop, {})


@pytest.fixture(scope="module")
def messy_results(request, spark, messy_shop):
    yield from _submit_queries(request, spark, messy_shop, STRESS_SETTINGS)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_shop):
    yield from _submit_queries(request, spark, empty_shop, {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_ordinary_data(name, ordinary_results, small_shop):
    assert_tables_equal(
        ordinary_results[name].result(), run_reference_sql(name, small_shop)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_data_with_groups_split(name, messy_results, messy_shop):
    assert_tables_equal(
        messy_results[name].result(), run_reference_sql(name, messy_shop)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(name, empty_results, empty_shop):
    assert_tables_equal(
        empty_results[name].result(), run_reference_sql(name, empty_shop)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_returns_no_rows_for_empty_tables(name, empty_results):
    assert empty_results[name].result().num_rows == 0
