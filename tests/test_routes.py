"""Routes and pairs of states against counting in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from trilha.functions.text import group_key
from trilha.plans import queries, routes
from trilha.sources.catalog import Layers


def legs_with_keys(spark, folder):
    return queries.silver_legs_query(spark, folder).withColumn("key", group_key("destino_uf")).filter("destino_uf is not null").collect()


def test_routes_equal_counting_all_subsequences(spark, sf001):
    legs = [r for r in legs_with_keys(spark, sf001) if r.sequencia_trecho is not None]
    label, stops, expected = {}, defaultdict(list), Counter()
    for r in legs:
        label[r.key] = min(r.destino_uf, label.get(r.key, r.destino_uf))
    for r in legs:
        stops[r.id_viagem].append((r.sequencia_trecho, label[r.key]))
    for trip in stops.values():
        names = [name for _, name in sorted(trip)]
        expected.update({route for size in range(2, len(names) + 1) for route in combinations(names, size)})
    got = {tuple(r.rota): r.qtd_viagens for r in queries.frequent_routes(spark, sf001).collect()}
    assert got == {route: n for route, n in expected.items() if n >= 30} and len(got) > 10


def test_routes_of_repeated_states(spark, tmp_path):
    legs = spark.createDataFrame([(t, n, s) for t in ("x", "y") for n, s in enumerate("ABABA")], "id_viagem string, sequencia_trecho int, destino_uf string")
    got = {"".join(r.rota): r.qtd_viagens for r in routes.frequent_routes(Layers(spark, "rotas_a", str(tmp_path)), legs, min_trips=2).collect()}
    assert got == {"".join(route): 2 for size in range(2, 6) for route in combinations("ABABA", size)}
    assert routes.frequent_routes(Layers(spark, "rotas_a", str(tmp_path)), legs.limit(0)).count() == 0


def test_pairs_of_states_are_close_and_grow(spark, sf001, tmp_path):
    trips, label = defaultdict(set), {}
    for r in legs_with_keys(spark, sf001):
        trips[r.key].add(r.id_viagem)
        label[r.key] = min(r.destino_uf, label.get(r.key, r.destino_uf))
    exact = {label[k]: ids for k, ids in trips.items()}
    layers, legs = Layers(spark, "uf_a", str(tmp_path)), queries.silver_legs_query(spark, sf001)
    routes.store_summaries(layers, legs.filter("id_viagem % 2 = 0"))
    grown = routes.states_visited_together(routes.store_summaries(layers, legs.filter("id_viagem % 2 = 1"), add=True))
    for found in (grown, queries.states_visited_together(spark, sf001)):
        rows = {(r.uf_a, r.uf_b): r for r in found.collect()}
        assert set(rows) == set(combinations(sorted(exact), 2))
        for (a, b), r in rows.items():
            allowed = 0.05 * max(len(exact[a]), len(exact[b]))
            for value, ids in ((r.viagens_ambas, exact[a] & exact[b]), (r.viagens_so_a, exact[a] - exact[b]), (r.viagens_so_b, exact[b] - exact[a])):
                assert abs(value - len(ids)) <= allowed
