"""Sharing trip totals among destinations, to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from trilha.plans import cost_shares, queries
from trilha.sources.catalog import Layers

TRIPS = "id_viagem string, valor_total decimal(12,2)"
LEGS = "id_viagem string, destino_cidade string, destino_uf string, numero_diarias decimal(10,2)"


def test_left_over_cents_go_to_the_largest_remainders(spark, tmp_path):
    trips = spark.createDataFrame([("a", Decimal("0.05")), ("b", Decimal("-1.00")), ("c", Decimal("7.00")), ("d", Decimal("2.00"))], TRIPS)
    half, none = Decimal("0.50"), Decimal("-3.00")
    legs = spark.createDataFrame([
        ("a", "Ouro", "Sul", half), ("a", "OURO", "Sul", half), ("a", "Prata", "Sul", half), ("a", "Cobre", "Sul", none),
        ("b", "Ouro", "Sul", None), ("b", "Prata", "Sul", None), ("b", "Cobre", "Sul", none),
        ("d", "Prata", None, half), ("x", "Zinco", "Sul", half),
    ], LEGS)
    known = legs.join(trips, "id_viagem", "left_semi")
    layers = Layers(spark, "parcelas", str(tmp_path))
    got = {(r.destino_cidade, r.destino_uf): (r.qtd_viagens, r.custo) for r in cost_shares.cost_by_destination(layers, known, trips).collect()}
    shares = {(r.id_viagem, r.destino_cidade): r.parcela for r in layers.table(cost_shares.SHARES).collect()}
    assert shares == {("a", "OURO"): Decimal("0.03"), ("a", "Prata"): Decimal("0.02"), ("a", "Cobre"): 0,
                      ("b", "Cobre"): Decimal("-0.34"), ("b", "OURO"): Decimal("-0.33"), ("b", "Prata"): Decimal("-0.33"), ("c", None): 7, ("d", None): 2}
    assert got == {("OURO", "Sul"): (2, Decimal("-0.30")), ("Prata", "Sul"): (2, Decimal("-0.31")), ("Cobre", "Sul"): (2, Decimal("-0.34")), (None, None): (2, 9)}


def test_shares_add_up_to_every_trips_total(spark, sf001):
    total = queries.derive_net_total(spark, sf001)
    assert queries.cost_by_destination(spark, sf001).agg(F.sum("custo")).first()[0] == total.agg(F.sum("valor_total")).first()[0]
    shares = spark.table(f"{queries.DATABASE}.{cost_shares.SHARES}").groupBy("id_viagem").agg(F.sum("parcela").alias("parcela"))
    assert shares.join(total, "id_viagem", "full").filter("not parcela <=> valor_total").count() == 0
