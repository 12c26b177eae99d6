"""Payers matched to agencies in spite of typing mistakes, against comparing all pairs."""

from __future__ import annotations

import random
from decimal import Decimal

from trilha.plans import payer_names, queries


def edits(a, b):
    """Number of single-character edits between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    known = sorted({"".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(60)})
    names = sorted({"".join(rng.choices("abcd", k=rng.randint(0, 11))) for _ in range(300)})
    got = payer_names.nearest_names(spark.createDataFrame([(n,) for n in names], "key string"),
                                    spark.createDataFrame([(k, f"{k}!") for k in known], "key string, label string"))
    expected = {}
    for name in names:
        distance, label = min((edits(name, k), f"{k}!") for k in known)
        if distance <= 2:
            expected[name] = label
    assert {r.key: r.label for r in got.collect()} == expected


def test_misspelt_payers_are_credited_to_their_agency(spark):
    # The misspelt names are made up for the test.
    trips = spark.createDataFrame([("Saúde",), ("SAUDE",), ("Transportes",), ("",)], "nome_orgao_superior string")
    paid = [("saude", 1), ("Sáude", 2), ("Sude", None), ("Tesouro", 8), (None, 16), ("Sude", None)]
    payments = spark.createDataFrame([(n, None if v is None else Decimal(v)) for n, v in paid], "nome_orgao_pagador string, valor decimal(10,2)")
    got = {tuple(r) for r in payer_names.payments_by_nearest_agency(trips, payments).collect()}
    assert got == {("SAUDE", 3, 4, Decimal(3)), ("Transportes", 0, 0, None), (None, 1, 2, Decimal(24))}


def test_every_payment_is_credited_once(spark, sf001):
    rows = queries.payments_by_nearest_agency(spark, sf001).collect()
    assert sum(r.qtd_pagamentos for r in rows) == queries.silver_payments_query(spark, sf001).count()
