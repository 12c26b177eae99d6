"""Every query with reference SQL matches DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from trilha.plans import queries
from trilha.plans.reference_sql import reference_sql

# Queries whose function name differs from the query name.
FUNCTIONS = {
    "silver_trips": queries.silver_trips_query,
}

# Jobs that publish Silver first; odd rows carry repeated leg sequences, which
# validation rejects, so these run only on clean data.
PUBLISHING = {"reload_silver", "scan_table", "gold_view", "analyse_layers"}

NAMES = sorted(reference_sql())


def query_function(name):
    return FUNCTIONS.get(name) or getattr(queries, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    assert_same_rows(query_function(name)(spark, sf001), sf001, reference_sql()[name])


@pytest.mark.parametrize("name", [n for n in NAMES if n not in PUBLISHING])
def test_matches_reference_odd_rows(spark, odd, name):
    assert_same_rows(query_function(name)(spark, odd), odd, reference_sql()[name])
