"""The quality gate publishes Silver only when every test stays within its limit."""

from __future__ import annotations

import pytest

from fixtures import golden_raw
from trilha.plans import jobs
from trilha.sources.catalog import Layers


def test_gate_decides_on_publication(spark, tmp_path):
    layers = Layers(spark, "portao", str(tmp_path))
    raw = golden_raw(spark)
    tests = {(r.teste, r.table_name, r.column_name): r for r in jobs.gated_silver(layers, raw).collect()}
    discarded = tests["descartes", "silver_pagamento", "*"]
    assert len(tests) == 13 and discarded.valor_pct == 20 and not discarded.aprovado
    assert not layers.exists("silver_viagem")
    relaxed = jobs.gated_silver(layers, raw, max_discarded=100, max_missing=100, max_out_of_range=100)
    assert relaxed.filter("not aprovado").count() == 0
    assert layers.table("silver_pagamento").count() == 4


def test_gate_names_a_broken_constraint(spark, tmp_path):
    raw = golden_raw(spark)
    raw["raw_viagem"] = raw["raw_viagem"].union(raw["raw_viagem"].limit(1))
    layers = Layers(spark, "portao_b", str(tmp_path))
    with pytest.warns(UserWarning, match="primary_key silver_viagem.id_viagem"):
        jobs.gated_silver(layers, raw, max_discarded=100, max_missing=100, max_out_of_range=100)
    assert not layers.exists("silver_viagem")
