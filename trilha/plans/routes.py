"""Which states trips visit together, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.functions.text import group_key
from trilha.operators.joins import checked_broadcast
from trilha.sources.catalog import Layers

SUMMARIES = "gold_viagens_por_uf"
SKETCH_SIZE = 14
"""Binary logarithm of how many ids a summary keeps; 14 gives an error of about 1%."""


def stop_sequences(legs: DataFrame) -> DataFrame:
    """(stops, trips): every sequence of destination states, in the order of legs, with the number of trips that have it."""
    used = legs.filter("sequencia_trecho is not null and destino_uf is not null").select("id_viagem", "sequencia_trecho", "destino_uf", group_key("destino_uf").alias("state"))
    labels = used.groupBy("state").agg(F.min("destino_uf").alias("label"))
    stops = used.join(checked_broadcast(labels), "state").groupBy("id_viagem").agg(F.sort_array(F.collect_list(F.struct("sequencia_trecho", "label"))).alias("stops"))
    return stops.groupBy(F.col("stops.label").alias("stops")).agg(F.count(F.lit(1)).alias("trips"))


def frequent_routes(layers: Layers, legs: DataFrame, min_trips: int = 30) -> DataFrame:
    """Every route of two or more states that at least ``min_trips`` trips contain, with or without stops in between.

    Routes grow by one state at a time. Each sequence keeps what follows the earliest place where it contains a
    route, so a trip counts once for every state that can come next; only routes that stay frequent grow on.
    """
    rest = layers.write("rotas_paradas", stop_sequences(legs)).select(F.array().cast("array<string>").alias("rota"), F.col("stops").alias("rest"), "trips")
    after = lambda state: F.slice("rest", F.array_position("rest", state).cast("int") + 1, F.size("rest"))
    found, length = None, 0
    while True:
        length += 1
        longer = rest.select("rota", "trips", F.explode(F.transform(F.array_distinct("rest"), lambda s: F.struct(s.alias("next"), after(s).alias("rest")))).alias("step"))
        longer = longer.select(F.array_append("rota", F.col("step.next")).alias("rota"), F.col("step.rest").alias("rest"), "trips")
        # Sequences that have come to the same point are one from here on.
        longer = layers.write(f"rotas_{length % 2}", longer.groupBy("rota", "rest").agg(F.sum("trips").alias("trips")))
        routes = layers.write(f"rotas_frequentes_{length}", longer.groupBy("rota").agg(F.sum("trips").alias("qtd_viagens")).filter(F.col("qtd_viagens") >= min_trips))
        if length > 1:
            found = routes if found is None else found.unionByName(routes)
            if routes.isEmpty():
                return found
        rest = longer.filter(F.size("rest") > 0).join(checked_broadcast(routes.select("rota")), "rota", "left_semi")


def summarise_states(legs: DataFrame) -> DataFrame:
    """Per destination state: its label and a Theta sketch of the trips that go there."""
    spelt = legs.filter("destino_uf is not null").groupBy("destino_uf").agg(F.theta_sketch_agg("id_viagem", SKETCH_SIZE).alias("resumo"))
    return merge_summaries(spelt.select(group_key("destino_uf").alias("estado"), F.col("destino_uf").alias("uf"), "resumo"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("estado").agg(F.min("uf").alias("uf"), F.theta_union_agg("resumo", SKETCH_SIZE).alias("resumo"))


def store_summaries(layers: Layers, legs: DataFrame, add: bool = False) -> DataFrame:
    """Store one summary per state; with ``add`` the legs of later trips join those already counted, which are not read again."""
    new = summarise_states(legs)
    return layers.write(SUMMARIES, merge_summaries(layers.table(SUMMARIES).unionByName(new)) if add else new)


def states_visited_together(summaries: DataFrame) -> DataFrame:
    """For every two states, about how many trips visit both and only one of them. There are as few rows as states."""
    a, b = (summaries.select(F.col("uf").alias(f"uf_{side}"), F.col("resumo").alias(side)) for side in "ab")
    trips = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("long").alias(name)
    return a.join(b, F.col("uf_a") < F.col("uf_b")).select(
        "uf_a", "uf_b", trips(F.theta_intersection("a", "b"), "viagens_ambas"),
        trips(F.theta_difference("a", "b"), "viagens_so_a"), trips(F.theta_difference("b", "a"), "viagens_so_b"))
