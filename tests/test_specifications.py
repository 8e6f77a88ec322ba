"""Tests that each job with a SQL specification returns exactly the result of that query."""

import pytest

from claimflow.jobs import JOBS
from claimflow.specifications import Specifications
from tests.comparison import assert_matches_sql, to_tuples, run_sql

SPECIFICATIONS = Specifications()
JOBS_WITH_SPECIFICATIONS = [name for name in JOBS if name in SPECIFICATIONS]


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATIONS)
def test_job_matches_sql_specification_on_edge_case_data(spark, odd_book, name):
    assert_matches_sql(JOBS[name](spark, odd_book), SPECIFICATIONS.sql(name), odd_book)


@pytest.mark.parametrize(
    "name",
    [
        "land_telemetry",
        "silver_customers",
        "silver_to_gold",
        "claim_insights",
        "linked_customers",
    ],
)
def test_job_matches_sql_specification_on_sample_data(spark, sample, name):
    assert_matches_sql(JOBS[name](spark, sample), SPECIFICATIONS.sql(name), sample)


def test_edge_case_data_covers_both_outcomes_of_both_rule_sets(odd_book):
    assert (
        len(to_tuples(run_sql(SPECIFICATIONS.sql("claims_end_to_end"), odd_book))) == 4
    )
