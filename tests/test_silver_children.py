"""Silver child tables equal the reference rebuild, apart from their arbitrary generated ids."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from trilha.plans import queries
from trilha.plans.reference_sql import SILVER_PRELUDE

CASES = [
    ("silver_payments_query", "id_pagamento", "silver_pagamento"),
    ("silver_tickets_query", "id_passagem", "silver_passagem"),
    ("silver_legs_query", "id_trecho", "silver_trecho"),
]


@pytest.mark.parametrize("function,key,table", CASES)
def test_child_rows_match_reference(spark, sf001, function, key, table):
    df = getattr(queries, function)(spark, sf001)
    ids = df.select(key)
    assert ids.distinct().count() == ids.count()
    assert ids.filter(f"{key} <= 0").count() == 0
    assert_same_rows(df.drop(key), sf001, "WITH " + SILVER_PRELUDE.strip() + f" SELECT * FROM {table}")


@pytest.mark.parametrize("function,key,table", CASES)
def test_child_ids_repeat_across_runs(spark, sf001, function, key, table):
    first = sorted(tuple(r) for r in getattr(queries, function)(spark, sf001).collect())
    second = sorted(tuple(r) for r in getattr(queries, function)(spark, sf001).collect())
    assert first == second
