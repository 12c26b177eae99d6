"""Places that a trip names in free text, compared with the places its legs went to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions.parse import parse_unsigned
from trilha.functions.text import blank_to_null, city_state_label, group_key, trim_spaces

HOME_COUNTRY, ABROAD = "Brasil", "Exterior"


def visited_place(city: str, state: str, country: str) -> Column:
    """'city/state', or 'country/Exterior' for a place abroad, which has no state; NULL when neither is known."""
    nation = blank_to_null(country)
    abroad = F.when(blank_to_null(state).isNull() & (nation != HOME_COUNTRY), city_state_label(nation, F.lit(ABROAD)))
    return F.coalesce(city_state_label(blank_to_null(city), blank_to_null(state)), abroad)


def destinations_without_legs(raw_viagem: DataFrame, raw_trecho: DataFrame) -> DataFrame:
    """Per trip with any: places it names that no leg went to, and places visited that it does not name.

    Places match ignoring case and accents. A return to where the trip's first leg started needs no mention. Rows are
    reduced to one per trip and place before the places of a trip, which are few, come together.
    """
    trip = trim_spaces("id_viagem").alias("id_viagem")
    number = F.lit(None).cast("int")
    named = raw_viagem.select(trip, F.explode_outer(F.split("destinos", ",")).alias("part")).select(
        "id_viagem", F.lit("named").alias("role"), blank_to_null("part").alias("place"), number.alias("number"))
    visit = F.struct(F.lit("visited").alias("role"), visited_place("destino_cidade", "destino_uf", "destino_pais").alias("place"), number.alias("number"))
    start = F.struct(F.lit("start").alias("role"), city_state_label(blank_to_null("origem_cidade"), blank_to_null("origem_uf")).alias("place"),
                     parse_unsigned("sequencia_trecho").alias("number"))
    legs = raw_trecho.select(trip, F.inline(F.array(visit, start)))

    spelling = lambda role: F.min(F.when(F.col("role") == role, F.col("place"))).alias(role)
    places = named.unionByName(legs).groupBy("id_viagem", group_key("place").alias("key")).agg(
        spelling("named"), spelling("visited"), F.min("number").alias("number"), F.bool_or(F.col("role") == "named").alias("of_trip"))
    trips = places.groupBy("id_viagem").agg(
        F.collect_list(F.struct("named", "visited", "number")).alias("places"), F.min("number").alias("first"), F.bool_or("of_trip").alias("exists"))
    unvisited = F.filter("places", lambda p: p["named"].isNotNull() & p["visited"].isNull())
    is_home = lambda p: F.coalesce(p["number"] == F.col("first"), F.lit(False))
    unnamed = F.filter("places", lambda p: p["visited"].isNotNull() & p["named"].isNull() & ~is_home(p))
    return trips.filter("exists").select(
        "id_viagem", F.array_sort(F.transform(unvisited, lambda p: p["named"])).alias("sem_trecho"),
        F.array_sort(F.transform(unnamed, lambda p: p["visited"])).alias("sem_mencao"),
    ).filter((F.size("sem_trecho") > 0) | (F.size("sem_mencao") > 0))
