"""Check that every plan expressible in SQL returns the same rows as its reference query."""

from functools import partial

import pytest

from tests.compare import assert_matches_sql
from tests.limits import TINY_LIMITS
from tests.rows import write_table
from wickline.plans.index import PLANS
from wickline.plans.sql import list_statement_names
from wickline.schemas import TABLES


def check_against_sql(data_dir, spark, name):
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, name)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("case", list_statement_names())
def test_matches_sql_on_recorded_data(side_by_side, small_data, case):
    side_by_side(partial(check_against_sql, small_data))


@pytest.mark.parametrize("case", list_statement_names())
def test_large_data_strategies_match_sql_on_edge_cases(side_by_side, odd_data, case):
    side_by_side(partial(check_against_sql, odd_data), TINY_LIMITS)


@pytest.mark.parametrize("case", PLANS)
def test_handles_empty_tables(side_by_side, empty_data, case):
    def check(spark, name):
        if name in list_statement_names():
            check_against_sql(empty_data, spark, name)
        else:
            assert PLANS[name](spark, empty_data).collect() == []

    side_by_side(check)
