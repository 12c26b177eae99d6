"""The golden fixture through Silver, Gold and the seven questions, against worked-out answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fixtures import golden_raw, raw_frame
from trilha.operators import quality
from trilha.plans import analytics
from trilha.plans.silver import build_silver


@pytest.fixture(scope="module")
def silver(spark):
    return build_silver(golden_raw(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver_trips_derive_total_and_duration(silver):
    got = {r.id_viagem: (r.valor_total, r.duracao_dias) for r in silver["silver_viagem"].collect()}
    assert got == {
        "001": (Decimal("1710.00"), 1),
        "002": (Decimal("300.00"), 4),
        "003": (Decimal("0.00"), 384),
        "004": (Decimal("-30.00"), None),
        "005": (Decimal("100.00"), -1),
    }


def test_reconciliation_flags_discards(spark, silver):
    got = {r.raw_table: (r.raw_rows, r.silver_rows, r.has_discards)
           for r in quality.reconcile_counts(golden_raw(spark), silver).collect()}
    assert got == {"raw_viagem": (5, 5, False), "raw_pagamento": (5, 4, True),
                   "raw_passagem": (2, 2, False), "raw_trecho": (7, 6, True)}


def test_q1(silver):
    got = rows(analytics.top_agencies_by_cost(silver["silver_viagem"]))
    assert got == [("Justiça", 2, Decimal("2010.00"), 1005.0), ("Educação", 1, Decimal("100.00"), 100.0),
                   ("Previdência", 1, Decimal("0.00"), 0.0), ("", 1, Decimal("-30.00"), -30.0)]


def test_q2_threshold(silver):
    legs, trips = silver["silver_trecho"], silver["silver_viagem"]
    assert rows(analytics.costliest_destinations(legs, trips)) == []
    got = rows(analytics.costliest_destinations(legs, trips, min_trips=2))
    assert got == [("Santos/São Paulo", 2, 1005.0), ("Brasília/Distrito Federal", 2, 855.0)]


def test_q3_and_mean_duration(silver):
    trips = silver["silver_viagem"]
    assert [r.id_viagem for r in analytics.longest_trips(trips).collect()] == ["003", "002", "001", "005", "004"]
    m = analytics.mean_trip_duration(trips).first()
    assert (m.trips_with_duration, m.media_duracao, m.media_arredondada) == (4, 97.0, 97.0)


def test_q4(silver):
    got = rows(analytics.payment_types(silver["silver_pagamento"]))
    assert got == [("DIÁRIAS", 3, pytest.approx(786.485), Decimal("1572.97")),
                   ("PASSAGEM", 1, 500.0, Decimal("500.00"))]


def test_q5(silver):
    got = rows(analytics.transport_modes(silver["silver_trecho"]))
    assert got == [("Aéreo", 3, 60.0), ("Inválido", 1, 20.0), ("Veículo Oficial", 1, 20.0)]


def test_q6(silver):
    got = rows(analytics.top_destination_states(silver["silver_trecho"]))
    assert got == [("São Paulo", 3, 2), ("Distrito Federal", 2, 2)]


def test_gold_and_q7(silver):
    gold = analytics.agency_spend(silver["silver_viagem"], silver["silver_pagamento"])
    got = rows(analytics.top_paying_agencies(gold))
    assert got == [("Justiça", 2, 3, Decimal("2072.97"), pytest.approx(690.99)),
                   ("Educação", 1, 1, None, None)]


def test_gold_total_matches_payments(silver):
    gold = analytics.agency_spend(silver["silver_viagem"], silver["silver_pagamento"])
    r = analytics.gold_total_check(silver["silver_pagamento"], gold).first()
    assert (r.payments_total, r.gold_total, r.matches) == (Decimal("2072.97"), Decimal("2072.97"), True)


def test_authorised_vs_paid_counts_unpaid_trips(silver):
    gold = analytics.agency_spend(silver["silver_viagem"], silver["silver_pagamento"])
    got = {r.orgao: (r.qtd_viagens, r.qtd_viagens_pagas, r.viagens_sem_pagamento)
           for r in analytics.authorised_vs_paid(silver["silver_viagem"], gold).collect()}
    assert got == {"Justiça": (2, 2, 0), "Educação": (1, 1, 0), "Previdência": (1, 0, 1), "": (1, 0, 1)}


def test_validation_passes_on_clean_fixture(spark):
    from trilha.plans.jobs import validation_report

    report = validation_report(golden_raw(spark))
    assert report.filter("violations > 0").count() == 0
    assert report.count() == 20


def test_foreign_key_check_counts_rows_of_unknown_trips(spark, silver):
    from trilha.operators.quality import validate_silver

    # Payments built without dropping orphans: trip 999 appears in one raw payment.
    raw = golden_raw(spark)
    loose = dict(silver)
    loose["silver_pagamento"] = raw["raw_pagamento"].selectExpr("trim(id_viagem) AS id_viagem",
                                                                "trim(tipo_pagamento) AS tipo_pagamento",
                                                                "CAST(NULL AS DECIMAL(10,2)) AS valor")
    report = {(r.check_name, r.table_name): r.violations for r in validate_silver(loose, {}).collect()}
    assert report[("foreign_key", "silver_pagamento")] == 1
    assert report[("foreign_key", "silver_trecho")] == 0


def test_gold_without_semi_join_ignores_bad_orphans_and_fails_on_known_bad_values(spark):
    from trilha.plans.silver import build_silver as build

    raw = dict(golden_raw(spark))
    # Made-up rows: an orphan with an unreadable amount must not matter; the same text on a known trip must fail.
    raw["raw_pagamento"] = raw["raw_pagamento"].unionByName(
        raw_frame(spark, "raw_pagamento", [dict(id_viagem="998", tipo_pagamento="DIÁRIAS", valor="12x")]))
    loose = build(raw, with_ids=False, drop_orphans=False)
    got = rows(analytics.top_paying_agencies(analytics.agency_spend(loose["silver_viagem"], loose["silver_pagamento"])))
    assert got[0][:4] == ("Justiça", 2, 3, Decimal("2072.97"))
    raw["raw_pagamento"] = raw["raw_pagamento"].unionByName(
        raw_frame(spark, "raw_pagamento", [dict(id_viagem="003", tipo_pagamento="DIÁRIAS", valor="12x")]))
    loose = build(raw, with_ids=False, drop_orphans=False)
    with pytest.raises(Exception, match="invalid payment value"):
        analytics.agency_spend(loose["silver_viagem"], loose["silver_pagamento"]).collect()


def test_destinations_ignore_values_they_do_not_read_and_validation_reports_them(spark):
    from trilha.plans import jobs
    from trilha.plans.silver import build_silver as build

    raw = dict(golden_raw(spark))
    # Made-up legs: an unreadable per-diem count on an orphan must not matter; on a known trip validation must report it.
    raw["raw_trecho"] = raw["raw_trecho"].unionByName(raw_frame(spark, "raw_trecho", [
        dict(id_viagem="998", sequencia_trecho="1", destino_cidade="Santos", destino_uf="São Paulo",
             numero_diarias="x")]))
    loose = build(raw, with_ids=False, drop_orphans=False)
    got = rows(analytics.costliest_destinations(loose["silver_trecho"], loose["silver_viagem"], min_trips=2))
    assert got == [("Santos/São Paulo", 2, 1005.0), ("Brasília/Distrito Federal", 2, 855.0)]
    raw["raw_trecho"] = raw["raw_trecho"].unionByName(raw_frame(spark, "raw_trecho", [
        dict(id_viagem="003", sequencia_trecho="9", destino_cidade="Santos", destino_uf="São Paulo",
             numero_diarias="x")]))
    loose = build(raw, with_ids=False, drop_orphans=False)
    got = rows(analytics.costliest_destinations(loose["silver_trecho"], loose["silver_viagem"], min_trips=2))
    assert {r[0]: r[1] for r in got}["Santos/São Paulo"] >= 2
    broken = {(r.table_name, r.column_name): r.violations for r in jobs.validation_report(raw).collect() if r.violations}
    assert broken == {("silver_trecho", "*"): 1}


def test_gold_check_holds_when_only_trip_counts_are_read(spark):
    from trilha.plans.silver import build_silver as build

    raw = dict(golden_raw(spark))
    # Made-up payment with an unreadable amount on a known trip.
    raw["raw_pagamento"] = raw["raw_pagamento"].unionByName(
        raw_frame(spark, "raw_pagamento", [dict(id_viagem="003", tipo_pagamento="DIÁRIAS", valor="12x")]))
    loose = build(raw, with_ids=False, drop_orphans=False)
    gold = analytics.agency_spend(loose["silver_viagem"], loose["silver_pagamento"])
    with pytest.raises(Exception, match="invalid payment value"):
        gold.select("orgao", "qtd_viagens").collect()
