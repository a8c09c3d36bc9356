"""Tests that corpus query results are unaffected by repeated executor loss."""

import pytest

from tallyweave.llm import queries
from tests.helpers import rows
from tests.test_lost_executors import losing_executors


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name", ["exact_copies", "near_copy_groups", "source_mix", "token_store_round_trip"]
)
def test_query_recovers_from_executor_loss(spark, sample_dir, name):
    query = getattr(queries, name)
    expected = rows(query(spark, sample_dir))
    with losing_executors(spark, every_seconds=3):
        assert rows(query(spark, sample_dir)) == expected
