"""Edge cases of the cleaning rules and constraints, one per rule. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from fixtures import golden_raw, raw_frame
from trilha.operators import quality
from trilha.plans import analytics
from trilha.plans.jobs import validation_report
from trilha.plans.silver import build_silver


def violations(raw):
    return {(r.check_name, r.table_name): r.violations for r in validation_report(raw).collect() if r.violations}


def test_negative_refund_is_accepted_and_adds_to_the_total(spark):
    raw = dict(golden_raw(spark))
    raw["raw_viagem"] = raw_frame(spark, "raw_viagem", [
        dict(id_viagem="001", nome_orgao_superior="A", valor_diarias="10,00", valor_devolucao="-1,00")])
    assert violations(raw) == {}
    trip = build_silver(raw)["silver_viagem"].first()
    assert trip.valor_total == Decimal("11.00")


def test_each_checked_column_rejects_negatives(spark):
    raw = {
        "raw_viagem": raw_frame(spark, "raw_viagem", [dict(id_viagem="1", nome_orgao_superior="A",
                                                           valor_diarias="-1,00")]),
        "raw_pagamento": raw_frame(spark, "raw_pagamento", [dict(id_viagem="1", tipo_pagamento="X",
                                                                 valor="-1,00")]),
        "raw_passagem": raw_frame(spark, "raw_passagem", [dict(id_viagem="1", valor_passagem="-1,00",
                                                               taxa_servico="-1,00")]),
        "raw_trecho": raw_frame(spark, "raw_trecho", [dict(id_viagem="1", sequencia_trecho="1",
                                                           numero_diarias="-1,00")]),
    }
    got = {(r.table_name, r.column_name): r.negative_rows
           for r in quality.check_non_negative(build_silver(raw)).collect()}
    assert got == {("silver_viagem", "valor_diarias"): 1, ("silver_pagamento", "valor"): 1,
                   ("silver_passagem", "valor_passagem"): 1, ("silver_passagem", "taxa_servico"): 1,
                   ("silver_trecho", "numero_diarias"): 1}


def test_repeated_sequence_fails_and_blank_sequences_pass(spark):
    raw = dict(golden_raw(spark))
    raw["raw_trecho"] = raw_frame(spark, "raw_trecho", [
        dict(id_viagem="002", sequencia_trecho=""), dict(id_viagem="002", sequencia_trecho=" "),
        dict(id_viagem="003", sequencia_trecho="1"), dict(id_viagem="003", sequencia_trecho="01"),
    ])
    got = [tuple(r) for r in quality.check_unique_leg_sequence(build_silver(raw)["silver_trecho"]).collect()]
    assert got == [("003", 1, 2)]
    assert violations(raw) == {("unique", "silver_trecho"): 2}


def test_destination_threshold_keeps_thirty_and_drops_twenty_nine(spark):
    trips = [dict(id_viagem=f"{i:03d}", nome_orgao_superior="A", valor_diarias="10,00") for i in range(59)]
    legs = [dict(id_viagem=f"{i:03d}", sequencia_trecho="1", destino_cidade="Santos", destino_uf="SP")
            for i in range(30)]
    legs += [dict(id_viagem=f"{i:03d}", sequencia_trecho="1", destino_cidade="Campos", destino_uf="RJ")
             for i in range(30, 59)]
    raw = dict(golden_raw(spark))
    raw["raw_viagem"] = raw_frame(spark, "raw_viagem", trips)
    raw["raw_trecho"] = raw_frame(spark, "raw_trecho", legs)
    silver = build_silver(raw)
    got = [tuple(r) for r in analytics.costliest_destinations(silver["silver_trecho"], silver["silver_viagem"]).collect()]
    assert got == [("Santos/SP", 30, 10.0)]
