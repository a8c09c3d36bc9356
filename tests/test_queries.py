"""Test that every built-in query runs and matches its reference SQL, if it has any."""

import re

import pytest

from tallyweave.queries.catalog import QUERIES, get_reference_sql
from tallyweave.session import overriding
from tests.awkward_tables import write_tables
from tests.helpers import assert_matches_sql, recording_plans


@pytest.fixture(scope="module")
def empty_dir(session, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def check_query(spark, name, data_dir):
    with recording_plans() as plans:
        result = QUERIES[name](spark, data_dir)
        if sql := get_reference_sql(name):
            assert_matches_sql(result, sql, data_dir)
        else:
            result.toArrow()
    assert plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_on_sample_tables(spark, sample_dir, name):
    check_query(spark, name, sample_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_on_edge_case_tables_in_dst_time_zone(spark, awkward_dir, name):
    with overriding(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check_query(spark, name, awkward_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_on_edge_case_tables_with_forced_skew_handling(crowded, awkward_dir, name):
    check_query(crowded, name, awkward_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(spark, empty_dir, name):
    check_query(spark, name, empty_dir)
