"""Runnable queries: each takes a SparkSession and the folder holding the Raw
tables (``raw_viagem.parquet`` and so on) and returns a DataFrame.

Queries that only read build Silver lazily from the Raw files, so Catalyst sees
one plan from the scan to the answer and prunes every column the answer does
not need. Queries that publish tables write them through ``Layers`` into the
session catalog (database ``viagens`` unless another is given) and return the
stored rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from trilha.operators import quality
from trilha.operators.keys import key_report
from trilha.operators.quality import union_all
from trilha.plans import (
    analytics, cost_shares, dossier, jobs, payer_names, places, restatements, routes, ticket_prices, travellers,
)
from trilha.plans.silver import build_silver, project_trip_columns, silver_trips
from trilha.schemas import GOLD_TABLE, SURROGATE_KEYS
from trilha.sources.catalog import Layers
from trilha.sources.raw import read_archives, read_deliveries, read_raw, read_raw_tables
from trilha.streaming import delivery_stream
from trilha.streaming.archive_stream import ingest_archive_stream

DATABASE = "viagens"


def _silver(spark: SparkSession, folder: str, with_ids: bool = False) -> dict[str, DataFrame]:
    return build_silver(read_raw_tables(spark, folder), strict=True, with_ids=with_ids)


def _joined_to_trips(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Silver tables for plans that inner-join every child row to its trip.

    Used by the Gold aggregate (payments) and the destination reports (legs):
    the join itself drops children of unknown trips, so they are not removed
    beforehand by a separate semi join on the same key.
    """
    return build_silver(read_raw_tables(spark, folder), strict=True, with_ids=False, drop_orphans=False)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return silver_trips(read_raw(spark, folder, "raw_viagem"))


def _layers(spark: SparkSession, database: str = DATABASE) -> Layers:
    return Layers(spark, database)


# ---------------------------------------------------------------- Silver builders

def silver_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    return _trips(spark, folder)


def silver_payments_query(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, with_ids=True)["silver_pagamento"]


def silver_tickets_query(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, with_ids=True)["silver_passagem"]


def silver_legs_query(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, with_ids=True)["silver_trecho"]


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    return project_trip_columns(read_raw(spark, folder, "raw_viagem"))


def derive_net_total(spark: SparkSession, folder: str) -> DataFrame:
    return _trips(spark, folder).select("id_viagem", "valor_total")


def derive_duration_days(spark: SparkSession, folder: str) -> DataFrame:
    return _trips(spark, folder).select("id_viagem", "data_inicio", "data_fim", "duracao_dias")


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.legs_with_destination(_silver(spark, folder)["silver_trecho"])


def concat_label(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.destination_labels(_silver(spark, folder)["silver_trecho"])


def trip_payment_join(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return analytics.trip_payment_join(s["silver_viagem"], s["silver_pagamento"])


def assign_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder, with_ids=True)
    return union_all([key_report(s[t], t, k) for t, k in SURROGATE_KEYS.items()])


# ---------------------------------------------------------------- raw profiles

def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_counts(read_raw_tables(spark, folder))


def trim_required(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trim_required(read_raw_tables(spark, folder))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.blank_to_null_counts(read_raw_tables(spark, folder))


def parse_decimal_br(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_amounts(read_raw_tables(spark, folder))


def parse_date_dmy(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_dates(read_raw_tables(spark, folder))


def parse_unsigned(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_sequences(read_raw(spark, folder, "raw_trecho"))


def list_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_rows(read_raw_tables(spark, folder))


# ---------------------------------------------------------------- constraints

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_silver(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(_silver(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(_trips(spark, folder))


def check_unique_leg_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_leg_sequence(_silver(spark, folder)["silver_trecho"])


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_type_bounds(jobs.known_raw_rows(read_raw_tables(spark, folder)))


def validate_silver(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.validation_report(read_raw_tables(spark, folder))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return quality.reconcile_counts(raw, build_silver(raw, strict=False, with_ids=False))


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return quality.quality_profile(s["silver_passagem"], s["silver_trecho"])


# ---------------------------------------------------------------- trips by agency

def q1_top_agencies_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_agencies_by_cost(_trips(spark, folder))


def agencies_by_cost_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.agencies_by_cost_sorted(_trips(spark, folder))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.share_of_total(_trips(spark, folder))


def spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_concentration(_trips(spark, folder))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.chart_series(_trips(spark, folder))


def trips_by_agency_collated(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trips_by_agency_collated(_trips(spark, folder))


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_cost_quantiles(_trips(spark, folder))


def q3_longest_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.longest_trips(_trips(spark, folder))


def flag_leader(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.flag_leader(_trips(spark, folder))


def short_label(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.short_labels(_trips(spark, folder))


def mean_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.mean_trip_duration(_trips(spark, folder))


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.monthly_spend(_layers(spark), _trips(spark, folder))


# ---------------------------------------------------------------- payments

def q4_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_types(_silver(spark, folder)["silver_pagamento"])


def format_brl(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_types_formatted(_silver(spark, folder)["silver_pagamento"])


def spend_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_by_payer(_silver(spark, folder)["silver_pagamento"])


def top_paying_units(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_paying_units(_silver(spark, folder)["silver_pagamento"])


def gold_agency_spend(spark: SparkSession, folder: str) -> DataFrame:
    s = _joined_to_trips(spark, folder)
    return analytics.agency_spend(s["silver_viagem"], s["silver_pagamento"])


def authorised_vs_paid(spark: SparkSession, folder: str) -> DataFrame:
    s = _joined_to_trips(spark, folder)
    gold = analytics.agency_spend(s["silver_viagem"], s["silver_pagamento"])
    return analytics.authorised_vs_paid(s["silver_viagem"], gold)


def gold_total_matches_payments(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    gold = analytics.agency_spend(s["silver_viagem"], s["silver_pagamento"])
    return analytics.gold_total_check(s["silver_pagamento"], gold)


# ---------------------------------------------------------------- legs

def q5_transport_modes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.transport_modes(_silver(spark, folder)["silver_trecho"])


def distinct_trips_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distinct_trips_by_mode(_silver(spark, folder)["silver_trecho"])


def q6_destination_states(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_destination_states(_silver(spark, folder)["silver_trecho"])


def legs_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.legs_per_trip(_silver(spark, folder)["silver_trecho"])


def approx_distinct_trips_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_trips_by_state(_silver(spark, folder)["silver_trecho"])


def legs_by_destination_label(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.legs_by_destination(_silver(spark, folder)["silver_trecho"])


def trip_destination_pairs(spark: SparkSession, folder: str) -> DataFrame:
    s = _joined_to_trips(spark, folder)
    return analytics.trip_destination_pairs(s["silver_trecho"], s["silver_viagem"])


def destinations_min_trips(spark: SparkSession, folder: str) -> DataFrame:
    s = _joined_to_trips(spark, folder)
    return analytics.destinations_min_trips(s["silver_trecho"], s["silver_viagem"])


def q2_costliest_destinations(spark: SparkSession, folder: str) -> DataFrame:
    s = _joined_to_trips(spark, folder)
    return analytics.costliest_destinations(s["silver_trecho"], s["silver_viagem"])


def stopover_or_destination(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stopovers_and_stays(_silver(spark, folder)["silver_trecho"])


def report_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return jobs.chart_bars({
        "q2": q2_costliest_destinations(spark, folder),
        "q3": analytics.longest_trips(s["silver_viagem"]),
        "q4": analytics.payment_types(s["silver_pagamento"]),
        "q5": analytics.transport_modes(s["silver_trecho"]),
        "q6": analytics.top_destination_states(s["silver_trecho"]),
        "q7": q7_top_paying_agencies(spark, folder),
    })


def top_1_answer(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    trips, pays, legs = s["silver_viagem"], s["silver_pagamento"], s["silver_trecho"]
    answers = {
        "q3": analytics.longest_trips(trips),
        "q4": analytics.payment_types(pays),
        "q5": analytics.transport_modes(legs),
        "q6": analytics.top_destination_states(legs),
        "q7": q7_top_paying_agencies(spark, folder),
    }
    return jobs.leading_rows(answers, list(answers))


def urgent_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.urgent_trip_share(_trips(spark, folder))


def payer_differs_from_agency(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return analytics.payments_by_other_agency(s["silver_viagem"], s["silver_pagamento"])


def legs_outside_trip_dates(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return analytics.legs_outside_trip_dates(s["silver_viagem"], s["silver_trecho"])


def ticket_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return analytics.ticket_lead_time(s["silver_viagem"], s["silver_passagem"])


def audit_trips(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return analytics.audit_trips(s["silver_viagem"], s["silver_pagamento"])


def double_travel_days(spark: SparkSession, folder: str) -> DataFrame:
    return travellers.double_travel_days(read_raw(spark, folder, "raw_viagem"))


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.frequent_routes(_layers(spark), _silver(spark, folder)["silver_trecho"])


def states_visited_together(spark: SparkSession, folder: str) -> DataFrame:
    return routes.states_visited_together(routes.store_summaries(_layers(spark), _silver(spark, folder)["silver_trecho"]))


def cost_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return cost_shares.cost_by_destination(_layers(spark), s["silver_trecho"], s["silver_viagem"])


def overpriced_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_prices.overpriced_tickets(_silver(spark, folder)["silver_passagem"])


def destinations_without_legs(spark: SparkSession, folder: str) -> DataFrame:
    return places.destinations_without_legs(read_raw(spark, folder, "raw_viagem"), read_raw(spark, folder, "raw_trecho"))


def payments_by_nearest_agency(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return payer_names.payments_by_nearest_agency(s["silver_viagem"], s["silver_pagamento"])


# ---------------------------------------------------------------- archives


def scan_csv_raw(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.checked_member_table(read_archives(spark, folder), "2025_Viagem.csv")


# ---------------------------------------------------------------- publishing jobs

def load_raw(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_raw(_layers(spark), read_raw_tables(spark, folder))


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_archives(_layers(spark), read_archives(spark, folder))


def reload_silver(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.reload_silver(_layers(spark), read_raw_tables(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.gated_silver(_layers(spark), read_raw_tables(spark, folder))


def gold_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return jobs.spend_dashboard(_layers(spark), s["silver_viagem"], s["silver_pagamento"])


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark)
    jobs.reload_silver(layers, read_raw_tables(spark, folder))
    return layers.table("silver_viagem").select(
        "id_viagem", "nome_orgao_superior", "data_inicio", "data_fim", "valor_total", "duracao_dias")


def trip_dossier(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Everything recorded about the given trips, by default the ten longest."""
    layers = _layers(spark, f"{DATABASE}_consulta")
    dossier.store_for_lookup(layers, build_silver(read_raw_tables(spark, folder), strict=False))
    if ids is None:
        ids = [r.id_viagem for r in analytics.longest_trips(layers.table("silver_viagem")).collect()]
    return dossier.trip_dossier(layers, ids)


def gold_table(spark: SparkSession, folder: str) -> DataFrame:
    s = _joined_to_trips(spark, folder)
    return jobs.gold_table(_layers(spark), s["silver_viagem"], s["silver_pagamento"])


def gold_view(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark)
    jobs.reload_silver(layers, read_raw_tables(spark, folder))
    return jobs.gold_view(layers)


def q7_top_paying_agencies(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark)
    s = _joined_to_trips(spark, folder)
    jobs.gold_table(layers, s["silver_viagem"], s["silver_pagamento"])
    return analytics.top_paying_agencies(layers.table(GOLD_TABLE))


def analyse_layers(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark)
    jobs.reload_silver(layers, read_raw_tables(spark, folder))
    return jobs.analyse_layers(layers)


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_all_layers(_layers(spark), read_archives(spark, folder))


def incremental_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark)
    jobs.reload_silver(layers, read_raw_tables(spark, folder))
    return jobs.incremental_silver_merge(layers, read_archives(spark, folder))


def _source_key(folder: str) -> str:
    """Separates what is kept between runs by the folder it was read from."""
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:8]


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_archive_stream(_layers(spark, f"{DATABASE}_stream_{_source_key(folder)}"), folder)


# ---------------------------------------------------------------- monthly deliveries


def restated_totals(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.restated_totals(read_deliveries(spark, folder))


def live_agency_spend(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_stream.live_agency_spend(_layers(spark, f"{DATABASE}_gastos_{_source_key(folder)}"), folder)
