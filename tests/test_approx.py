"""Approximate answers against exact brute-force values over the same tables."""

from __future__ import annotations

import math

from compare import duckdb_rows
from trilha.plans import queries
from trilha.plans.reference_sql import SILVER_PRELUDE


def test_approx_distinct_trips_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, "WITH " + SILVER_PRELUDE.strip() + " SELECT destino_uf, qtd_trechos, qtd_viagens FROM states")
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r.destino_uf: (r.qtd_trechos, r.qtd_viagens_aprox)
           for r in queries.approx_distinct_trips_by_state(spark, sf001).collect()}
    assert set(got) == set(want)
    for state, (legs, approx) in got.items():
        assert legs == want[state][0]
        assert abs(approx - want[state][1]) <= 0.05 * want[state][1]


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    _, rows = duckdb_rows(sf001, "WITH " + SILVER_PRELUDE.strip() + """
        SELECT min(nome_orgao_superior) OVER (PARTITION BY strip_accents(lower(nome_orgao_superior))) AS orgao,
               valor_total FROM silver_viagem""")
    groups: dict[str, list] = {}
    for orgao, v in rows:
        groups.setdefault(orgao, []).append(v)
    got = {r.orgao: r for r in queries.approx_cost_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for orgao, values in groups.items():
        values.sort()
        n = len(values)
        assert got[orgao].qtd_viagens == n
        for q, answer in ((0.5, got[orgao].p50), (0.9, got[orgao].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
