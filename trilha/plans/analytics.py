"""Gold aggregate and the business questions, over Silver DataFrames.

Every function takes Silver tables (stored or built lazily from Raw) and
returns a lazy DataFrame. Text keys group ignoring case and accents through a
binary group key; see ``trilha.operators.collated`` for how spellings are
merged with hash aggregation and labelled with their smallest spelling.

Measures are summed as decimals; means are returned as doubles computed as
sum / count of the non-NULL values, so no precision is lost before the final
division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions.format import format_brl
from trilha.functions.text import city_state_label, group_key, short_trip_label
from trilha.operators.collated import group_columns, label_groups, merge_spellings, with_group_columns
from trilha.operators.ranking import share_pct, top_k, with_position


def with_grand_total(groups: DataFrame, measure: str, name: str) -> DataFrame:
    """Add the sum of ``measure`` over all rows as column ``name``.

    The total is a one-row aggregate joined to every group row; a single row
    is always safe to broadcast, and no window gathers the groups in one task.
    """
    total = groups.agg(F.sum(measure).alias(name))
    return groups.crossJoin(F.broadcast(total))


def _mean(total: str, count: str):
    return F.try_divide(F.col(total).cast("double"), F.nullif(F.col(count), F.lit(0)).cast("double"))


# ---------------------------------------------------------------- trips by agency

def agency_costs(trips: DataFrame) -> DataFrame:
    """Per parent agency group: trips, summed net total and mean net total.

    Columns: orgao, qtd_viagens, custo_total decimal(22,2), custo_medio double.
    """
    pre = trips.groupBy("nome_orgao_superior").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_total").alias("s"))
    merged = merge_spellings(pre, ["nome_orgao_superior"], ["orgao"], [
        F.sum("n").alias("qtd_viagens"), F.sum("s").cast("decimal(22,2)").alias("custo_total")])
    return merged.select("orgao", "qtd_viagens", "custo_total",
                         _mean("custo_total", "qtd_viagens").alias("custo_medio"))


def cost_order() -> list:
    return [F.col("custo_total").desc_nulls_last(), F.col("orgao").asc()]


def top_agencies_by_cost(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` agencies with the highest total net trip cost."""
    return top_k(agency_costs(trips), cost_order(), k)


def agencies_by_cost_sorted(trips: DataFrame) -> DataFrame:
    """Every agency group with its 1-based position by total cost."""
    return with_position(agency_costs(trips), cost_order()).orderBy("posicao")


def share_of_total(trips: DataFrame) -> DataFrame:
    """Each agency's percentage of the grand total net trip cost."""
    costs = agency_costs(trips)
    return with_grand_total(costs, "custo_total", "grand").select(
        "orgao", "custo_total", share_pct(F.col("custo_total"), F.col("grand")).alias("share_pct"))


def spend_concentration(trips: DataFrame, k: int = 5) -> DataFrame:
    """Each top-``k`` agency's share of the top group's combined cost."""
    top = top_agencies_by_cost(trips, k)
    five = F.sum("custo_total").over(Window.partitionBy())
    return top.select("orgao", "custo_total",
                      share_pct(F.col("custo_total"), five).alias("share_top5_pct"))


def chart_series(trips: DataFrame, k: int = 5) -> DataFrame:
    """Top-agency chart data: cost in millions, the leader drawn last."""
    top = with_position(top_agencies_by_cost(trips, k), cost_order(), "pos")
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return top.select("orgao", (F.col("custo_total").cast("double") / F.lit(1_000_000.0)).alias("custo_milhoes"),
                      (n - F.col("pos") + F.lit(1)).cast("int").alias("ordem"))


def trips_by_agency_collated(trips: DataFrame) -> DataFrame:
    """Trips per agency group and how many exact spellings the group holds."""
    pre = trips.groupBy("nome_orgao_superior").agg(F.count(F.lit(1)).alias("n"))
    return merge_spellings(pre, ["nome_orgao_superior"], ["orgao"], [
        F.sum("n").alias("qtd_viagens"), F.count(F.lit(1)).alias("grafias")])


def approx_cost_quantiles(trips: DataFrame, sketch_k: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile of net trip cost per agency group.

    A KLL quantile sketch of the cost in cents is built per exact spelling and
    the sketches are merged per group, so no group ever gathers its rows. The
    sketch returns observed values; with k=2000 the rank error stays well
    under 1% of the group size, and groups smaller than k are exact.
    """
    cents = (F.col("valor_total") * F.lit(100)).cast("bigint")
    pre = trips.groupBy("nome_orgao_superior").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(cents, sketch_k).alias("sk"))
    merged = merge_spellings(pre, ["nome_orgao_superior"], ["orgao"], [
        F.sum("n").alias("qtd_viagens"), F.kll_merge_agg_bigint("sk", sketch_k).alias("sk")])

    def quantile(q: float):
        value = F.kll_sketch_get_quantile_bigint("sk", F.lit(q))
        return (value.cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)")

    return merged.select("orgao", "qtd_viagens", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def monthly_agency_spend(trips: DataFrame) -> DataFrame:
    """Trips and net cost per start month ('yyyy-MM', NULL kept) and agency group within it."""
    pre = trips.groupBy(F.date_format("data_inicio", "yyyy-MM").alias("mes"), "nome_orgao_superior").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_total").alias("s"))
    return merge_spellings(pre, ["nome_orgao_superior"], ["orgao"], [
        F.sum("n").alias("qtd_viagens"), F.sum("s").cast("decimal(22,2)").alias("custo_total")], exact=["mes"])


# ---------------------------------------------------------------- trips alone

def longest_order() -> list:
    return [F.col("duracao_dias").desc_nulls_last(), F.col("valor_total").desc_nulls_last(),
            F.col("id_viagem").asc()]


def longest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest trips by inclusive duration, ties by higher net total."""
    return top_k(trips.select("id_viagem", "nome_orgao_superior", "cargo", "data_inicio", "data_fim",
                              "duracao_dias", "valor_total"), longest_order(), k)


def flag_leader(trips: DataFrame, k: int = 10) -> DataFrame:
    """The longest-trips ranking with positions; only the first row is the leader."""
    ranked = with_position(longest_trips(trips, k), longest_order())
    return ranked.select("id_viagem", "posicao", (F.col("posicao") == 1).alias("is_leader")).orderBy("posicao")


def short_labels(trips: DataFrame, k: int = 10) -> DataFrame:
    """Chart labels of the longest trips: id tail plus the head of the agency name."""
    return longest_trips(trips, k).select(
        "id_viagem", short_trip_label(F.col("id_viagem"), F.col("nome_orgao_superior")).alias("rotulo"))


def mean_trip_duration(trips: DataFrame) -> DataFrame:
    """Mean inclusive duration over trips that have one, raw and rounded to one decimal."""
    return trips.agg(F.count("duracao_dias").alias("trips_with_duration"),
                     F.avg(F.col("duracao_dias").cast("double")).alias("media_duracao")).select(
        "trips_with_duration", "media_duracao", F.bround("media_duracao", 1).alias("media_arredondada"))


# ---------------------------------------------------------------- payments

def payment_types(payments: DataFrame) -> DataFrame:
    """Every payment type with payments, mean and total value, ranked by mean value."""
    pre = payments.groupBy("tipo_pagamento").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"), F.count("valor").alias("c"))
    merged = merge_spellings(pre, ["tipo_pagamento"], ["label"], [
        F.sum("n").alias("qtd_pagamentos"), F.sum("s").cast("decimal(20,2)").alias("valor_total"),
        F.sum("c").alias("c")])
    return merged.select(F.col("label").alias("tipo_pagamento"), "qtd_pagamentos",
                         _mean("valor_total", "c").alias("valor_medio"), "valor_total").orderBy(
        F.col("valor_medio").desc_nulls_last(), F.col("tipo_pagamento").asc())


def payment_types_formatted(payments: DataFrame) -> DataFrame:
    """The payment-type report with its money columns as Brazilian currency text."""
    return payment_types(payments).select(
        "tipo_pagamento", format_brl(F.col("valor_total")).alias("valor_total_fmt"),
        format_brl(F.col("valor_medio")).alias("valor_medio_fmt"))


def _paid_by(payments: DataFrame, key: str, label: str) -> DataFrame:
    pre = payments.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"), F.count("valor").alias("c"))
    merged = merge_spellings(pre, [key], [label], [
        F.sum("n").alias("qtd_pagamentos"), F.sum("s").cast("decimal(20,2)").alias("total_pago"),
        F.sum("c").alias("c")])
    return merged


def spend_by_payer(payments: DataFrame) -> DataFrame:
    """Per paying agency group (NULL payers one group): payments, total and mean paid."""
    return _paid_by(payments, "nome_orgao_pagador", "orgao_pagador").select(
        "orgao_pagador", "qtd_pagamentos", "total_pago", _mean("total_pago", "c").alias("valor_medio"))


def top_paying_units(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` paying units with the highest total paid."""
    units = _paid_by(payments.filter(F.col("nome_ug_pagadora").isNotNull()), "nome_ug_pagadora",
                     "label").select(F.col("label").alias("nome_ug_pagadora"), "qtd_pagamentos", "total_pago")
    return top_k(units, [F.col("total_pago").desc_nulls_last(), F.col("nome_ug_pagadora").asc()], k)


def trip_payment_join(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment with its trip's agency and net total (inner join on trip id)."""
    t = trips.select("id_viagem", "nome_orgao_superior", "valor_total")
    p = payments.select("id_viagem", "tipo_pagamento", "valor")
    return t.join(p, "id_viagem", "inner").select(
        "id_viagem", "nome_orgao_superior", "tipo_pagamento", "valor", "valor_total")


def agency_spend(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Gold: per trip-agency group, distinct paid trips, payments, total paid and mean payment.

    Payments are reduced to one row per trip before the join, so the join moves
    one row per trip instead of one per payment. Credit goes to the trip's
    agency; trips without payments vanish. Payments may still include orphans
    (see ``silver_children``): the inner join drops them.
    """
    partial = [F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"), F.count("valor").alias("c")]
    checked = "__unparsed" in payments.columns
    if checked:
        partial.append(F.sum("__unparsed").alias("bad"))
    per_trip = payments.groupBy("id_viagem").agg(*partial)
    joined = trips.select("id_viagem", "nome_orgao_superior").join(per_trip, "id_viagem", "inner")
    if checked:
        # Payments still holding orphans were parsed leniently; a bad value of a known trip fails here.
        # The check sits in the group key, which every aggregate needs and which reads both join sides.
        guard = F.raise_error(F.format_string("invalid payment value for trip %s", F.col("id_viagem")))
        joined = joined.select("*", F.when(F.col("bad") == 0, group_key(F.col("nome_orgao_superior")))
                               .otherwise(guard).alias("__group0")).drop("bad")
    else:
        joined = with_group_columns(joined, ["nome_orgao_superior"])
    per_group = joined.groupBy("__group0").agg(
        F.count_distinct("id_viagem").alias("qtd_viagens"), F.sum("n").alias("qtd_pagamentos"),
        F.sum("s").cast("decimal(20,2)").alias("total_pago"), F.sum("c").alias("c"),
        F.min("nome_orgao_superior").alias("orgao"))
    return per_group.select("orgao", "qtd_viagens", "qtd_pagamentos", "total_pago",
                         _mean("total_pago", "c").alias("ticket_medio"))


def gold_order() -> list:
    return [F.col("total_pago").desc_nulls_last(), F.col("orgao").asc()]


def top_paying_agencies(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agencies with the highest amount paid, from Gold rows."""
    return top_k(gold.select("orgao", "qtd_viagens", "qtd_pagamentos", "total_pago", "ticket_medio"),
                 gold_order(), k)


def authorised_vs_paid(trips: DataFrame, gold: DataFrame) -> DataFrame:
    """Per agency group: authorised net cost against the amount paid, and unpaid trips."""
    left = agency_costs(trips).select("orgao", "qtd_viagens", F.col("custo_total").alias("custo_autorizado"))
    right = gold.select(F.col("orgao").alias("g_orgao"), F.col("qtd_viagens").alias("g_viagens"),
                        "total_pago")
    joined = left.join(right, group_key(F.col("orgao")) == group_key(F.col("g_orgao")), "left")
    paid = F.coalesce(F.col("g_viagens"), F.lit(0)).cast("bigint")
    return joined.select("orgao", "qtd_viagens", "custo_autorizado", paid.alias("qtd_viagens_pagas"),
                         "total_pago", (F.col("qtd_viagens") - paid).alias("viagens_sem_pagamento"))


def gold_total_check(payments: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: total of Silver payments, total of Gold, and whether they agree."""
    p = payments.agg(F.sum("valor").cast("decimal(38,2)").alias("payments_total"))
    g = gold.agg(F.sum("total_pago").cast("decimal(38,2)").alias("gold_total"))
    return p.crossJoin(g).select(
        "payments_total", "gold_total",
        F.col("payments_total").eqNullSafe(F.col("gold_total")).alias("matches"))


# ---------------------------------------------------------------- legs

def transport_modes(legs: DataFrame) -> DataFrame:
    """Legs per transport mode group and each one's share of all legs with a mode."""
    pre = legs.filter(F.col("meio_transporte").isNotNull()).groupBy("meio_transporte").agg(
        F.count(F.lit(1)).alias("n"))
    merged = merge_spellings(pre, ["meio_transporte"], ["label"], [F.sum("n").alias("qtd_trechos")])
    return with_grand_total(merged, "qtd_trechos", "total").select(
        F.col("label").alias("meio_transporte"), "qtd_trechos",
        share_pct(F.col("qtd_trechos"), F.col("total")).alias("participacao_pct")).orderBy(
        F.col("qtd_trechos").desc(), F.col("meio_transporte").asc())


def _trips_per_group(legs: DataFrame, key: str, label: str) -> DataFrame:
    """Per group of ``key``: legs and exact distinct trips, trips deduplicated across spellings."""
    pre = legs.filter(F.col(key).isNotNull()).groupBy(*group_columns([key]), key, "id_viagem").agg(
        F.count(F.lit(1)).alias("n"))
    per_trip = pre.groupBy("__group0", "id_viagem").agg(F.sum("n").alias("n"), F.min(key).alias(label))
    return per_trip.groupBy("__group0").agg(F.sum("n").alias("qtd_trechos"), F.count(F.lit(1)).alias("qtd_viagens"),
                                            F.min(label).alias(label))


def distinct_trips_by_mode(legs: DataFrame) -> DataFrame:
    """Per transport mode group: legs and exact distinct trips."""
    return _trips_per_group(legs, "meio_transporte", "label").select(
        F.col("label").alias("meio_transporte"), "qtd_trechos", "qtd_viagens")


def destination_states(legs: DataFrame) -> DataFrame:
    """Per destination state group: legs and exact distinct trips, no limit."""
    return _trips_per_group(legs, "destino_uf", "label").select(
        F.col("label").alias("destino_uf"), "qtd_trechos", "qtd_viagens")


def state_order() -> list:
    return [F.col("qtd_trechos").desc(), F.col("destino_uf").asc()]


def top_destination_states(legs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destination states reached by the most legs, with distinct trips."""
    return top_k(destination_states(legs), state_order(), k)


def legs_per_trip(legs: DataFrame, k: int = 10) -> DataFrame:
    """Top destination states with legs per distinct trip (stopover against final destination)."""
    return top_destination_states(legs, k).select(
        "destino_uf", "qtd_trechos", "qtd_viagens",
        F.try_divide(F.col("qtd_trechos").cast("double"),
                     F.nullif(F.col("qtd_viagens"), F.lit(0)).cast("double")).alias("trechos_por_viagem"))


def approx_distinct_trips_by_state(legs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per state group: exact legs and an HLL estimate of distinct trips.

    Sketches are built per exact spelling and unioned per group, so trips that
    appear under two spellings are counted once without a distinct shuffle.
    """
    pre = legs.filter(F.col("destino_uf").isNotNull()).groupBy("destino_uf").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("id_viagem", lg_config_k).alias("sk"))
    merged = merge_spellings(pre, ["destino_uf"], ["label"], [
        F.sum("n").alias("qtd_trechos"), F.hll_union_agg("sk").alias("sk")])
    return merged.select(F.col("label").alias("destino_uf"), "qtd_trechos",
                         F.hll_sketch_estimate("sk").alias("qtd_viagens_aprox"))


def destination_labels(legs: DataFrame) -> DataFrame:
    """Every leg with its 'city/state' label, NULL when either part is NULL."""
    return legs.select("id_viagem", "sequencia_trecho",
                       city_state_label(F.col("destino_cidade"), F.col("destino_uf")).alias("destino"))


def legs_with_destination(legs: DataFrame) -> DataFrame:
    """Legs whose destination city and state are both present."""
    return legs.filter(F.col("destino_cidade").isNotNull() & F.col("destino_uf").isNotNull()).select(
        "id_viagem", "sequencia_trecho", "destino_cidade", "destino_uf")


DEST_KEYS = ["destino_cidade", "destino_uf"]
DEST_LABELS = ["cidade_label", "uf_label"]


def legs_by_destination(legs: DataFrame) -> DataFrame:
    """Legs per destination group, labelled 'city/state'."""
    pre = legs_with_destination(legs).groupBy(*DEST_KEYS).agg(F.count(F.lit(1)).alias("n"))
    merged = merge_spellings(pre, DEST_KEYS, DEST_LABELS, [F.sum("n").alias("qtd_trechos")])
    return merged.select(city_state_label(*DEST_LABELS).alias("destino"), "qtd_trechos")


def _destination_trips(legs: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per destination spelling, trip and trip total, for legs whose trip exists.

    Legs are first reduced to one row per exact destination spelling and trip;
    the inner join with trips then both attaches the trip's net total and
    drops legs of unknown trips, so ``legs`` may still hold orphans (see
    ``silver_children``). The rows carry the ``__group`` keys of both parts.
    """
    pre = legs_with_destination(legs).groupBy(*group_columns(DEST_KEYS), *DEST_KEYS, "id_viagem").agg(
        F.count(F.lit(1)).alias("n"))
    return pre.join(trips.select("id_viagem", "valor_total"), "id_viagem", "inner")


def trip_destination_pairs(legs: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per destination group and trip reaching it, with the trip's net total.

    This result has a row per trip and destination, so its labels are joined
    to large rows; the label table (one row per destination group) is
    broadcast after a size check.
    """
    known = _destination_trips(legs, trips)
    pairs = known.groupBy("__group0", "__group1", "id_viagem", "valor_total").agg(F.sum("n").alias("n"))
    labelled = label_groups(pairs, known, DEST_KEYS, DEST_LABELS)
    return labelled.select(F.col("cidade_label").alias("destino_cidade"), F.col("uf_label").alias("destino_uf"),
                           "id_viagem", "valor_total")


def destinations_min_trips(legs: DataFrame, trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Destinations reached by at least ``min_trips`` trips with their mean trip total.

    The smallest spelling of each group goes through the same aggregations as
    its measures, so legs and trips are read and joined once.
    """
    labels = [F.min(k).alias(n) for k, n in zip(DEST_KEYS, DEST_LABELS)]
    pairs = _destination_trips(legs, trips).groupBy("__group0", "__group1", "id_viagem", "valor_total").agg(*labels)
    per_group = pairs.groupBy("__group0", "__group1").agg(
        F.count(F.lit(1)).alias("qtd_viagens"), F.sum("valor_total").alias("s"),
        *[F.min(n).alias(n) for n in DEST_LABELS]).filter(F.col("qtd_viagens") >= min_trips)
    return per_group.select(city_state_label("cidade_label", "uf_label").alias("destino"), "qtd_viagens",
                           _mean("s", "qtd_viagens").alias("custo_medio"))


def costliest_destinations(legs: DataFrame, trips: DataFrame, k: int = 3, min_trips: int = 30) -> DataFrame:
    """The ``k`` destinations with the highest mean trip total among those with enough trips."""
    return top_k(destinations_min_trips(legs, trips, min_trips),
                 [F.col("custo_medio").desc_nulls_last(), F.col("destino").asc()], k)


# ---------------------------------------------------------------- one-line answers

def first_answer(question: str, ranked: DataFrame, order: list, answer: str, value: str) -> DataFrame:
    """The first row of a ranking as (question, answer, value double); empty if the ranking is."""
    return top_k(ranked, order, 1).select(F.lit(question).alias("question"),
                                          F.col(answer).cast("string").alias("answer"),
                                          F.col(value).cast("double").alias("value"))


# ---------------------------------------------------------------- further spending and quality reports

def urgent_trip_share(trips: DataFrame, urgent: str = "SIM") -> DataFrame:
    """Per agency group: trips flagged urgent, and their share of the agency's trips and net cost."""
    is_urgent = F.coalesce(group_key(F.col("viagem_urgente")) == group_key(F.lit(urgent)), F.lit(False))
    zero = F.lit(0).cast("decimal(12,2)")
    pre = trips.groupBy("nome_orgao_superior").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_urgent).alias("u"), F.sum("valor_total").alias("s"),
        F.sum(F.when(is_urgent, F.col("valor_total")).otherwise(zero)).alias("su"))
    merged = merge_spellings(pre, ["nome_orgao_superior"], ["orgao"], [
        F.sum("n").alias("qtd_viagens"), F.sum("u").alias("qtd_urgentes"),
        F.sum("s").cast("decimal(22,2)").alias("custo_total"),
        F.sum("su").cast("decimal(22,2)").alias("custo_urgente")])
    return merged.select("orgao", "qtd_viagens", "qtd_urgentes",
                         share_pct(F.col("qtd_urgentes"), F.col("qtd_viagens")).alias("pct_urgentes"),
                         "custo_total", "custo_urgente",
                         share_pct(F.col("custo_urgente"), F.col("custo_total")).alias("pct_custo_urgente"))


def payments_by_other_agency(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Per trip-agency group: payments, and those paid by another agency with their total.

    A payer differs when its name does not match the trip's agency ignoring
    case and accents; a payment without a payer name is not counted as
    differing. Payments are first reduced to one row per trip and payer.
    """
    per_payer = payments.groupBy("id_viagem", "nome_orgao_pagador").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"))
    joined = trips.select("id_viagem", "nome_orgao_superior").join(per_payer, "id_viagem", "inner")
    other = F.coalesce(group_key(F.col("nome_orgao_pagador")) != group_key(F.col("nome_orgao_superior")),
                       F.lit(False))
    pre = joined.groupBy("nome_orgao_superior").agg(
        F.sum("n").alias("n"), F.sum(F.when(other, F.col("n")).otherwise(F.lit(0))).alias("d"),
        F.sum(F.when(other, F.col("s"))).alias("sd"))
    merged = merge_spellings(pre, ["nome_orgao_superior"], ["orgao"], [
        F.sum("n").alias("qtd_pagamentos"), F.sum("d").alias("qtd_outro_pagador"),
        F.sum("sd").cast("decimal(20,2)").alias("valor_outro_pagador")])
    return merged.select("orgao", "qtd_pagamentos", "qtd_outro_pagador",
                         share_pct(F.col("qtd_outro_pagador"), F.col("qtd_pagamentos")).alias("pct_outro_pagador"),
                         "valor_outro_pagador")


def legs_outside_trip_dates(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Trips with legs dated before their start or after their end, and how many such legs.

    A leg is outside when its origin or destination date (when present) falls
    before the trip's start or after its end (when present). Legs are reduced
    to one row per trip and date pair before the join.
    """
    per_dates = legs.groupBy("id_viagem", "origem_data", "destino_data").agg(F.count(F.lit(1)).alias("n"))
    joined = trips.select("id_viagem", "data_inicio", "data_fim").join(per_dates, "id_viagem", "inner")

    def outside(d):
        return F.coalesce(d < F.col("data_inicio"), F.lit(False)) | F.coalesce(d > F.col("data_fim"), F.lit(False))

    bad = outside(F.col("origem_data")) | outside(F.col("destino_data"))
    per_trip = joined.groupBy("id_viagem", "data_inicio", "data_fim").agg(
        F.sum("n").alias("qtd_trechos"), F.sum(F.when(bad, F.col("n")).otherwise(F.lit(0))).alias("qtd_fora"))
    return per_trip.filter(F.col("qtd_fora") > 0)


def ticket_lead_time(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per number of days between a ticket's issue and its trip's start: tickets, mean price, urgent ones.

    Tickets are summed per trip and issue date before the join. Negative days mean a ticket issued
    after the start; tickets or trips without a date form the NULL row.
    """
    per_date = tickets.groupBy("id_viagem", "data_emissao").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_passagem").alias("s"), F.count("valor_passagem").alias("c"))
    urgent = F.coalesce(F.lower("viagem_urgente") == "sim", F.lit(False))
    joined = trips.select("id_viagem", "data_inicio", urgent.alias("urgente")).join(per_date, "id_viagem", "inner")
    per_day = joined.groupBy(F.date_diff("data_inicio", "data_emissao").alias("antecedencia_dias")).agg(
        F.sum("n").alias("qtd_passagens"), F.sum("s").alias("s"), F.sum("c").alias("c"),
        F.sum(F.when(F.col("urgente"), F.col("n")).otherwise(F.lit(0))).alias("qtd_urgentes"))
    return per_day.select("antecedencia_dias", "qtd_passagens", _mean("s", "c").alias("valor_medio"), "qtd_urgentes")


def audit_trips(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips whose cost, dates and payments do not fit together, each with the list of its findings."""
    paid = payments.groupBy("id_viagem").agg(F.sum("valor").cast("decimal(20,2)").alias("total_pago"), F.lit(True).alias("pago"))
    findings = {
        "custo_zero": F.col("valor_total") == 0,
        "custo_negativo": F.col("valor_total") < 0,
        "sem_pagamento": F.col("pago").isNull(),
        "pago_acima": F.col("total_pago") > F.col("valor_total"),
        "datas_invertidas": F.col("duracao_dias") < 1,
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in findings.items()]))
    return trips.join(paid, "id_viagem", "left").select(
        "id_viagem", "nome_orgao_superior", "situacao", "duracao_dias", "valor_total", "total_pago",
        found.alias("achados")).filter(F.size("achados") > 0)


def spend_cube(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments by start month, agency and payment type, with every subtotal (``nivel`` names its dimensions).

    Distinct trips do not add up, so each level counts its own. Payments are reduced to one row per
    trip and type spelling before the join. A label is the group's smallest spelling among all joined rows,
    found over the finished groups.
    """
    per_type = payments.groupBy("id_viagem", "tipo_pagamento").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"))
    joined = trips.select("id_viagem", F.date_format("data_inicio", "yyyy-MM").alias("mes"), "nome_orgao_superior").join(
        per_type, "id_viagem", "inner")
    keyed = with_group_columns(joined, ["nome_orgao_superior", "tipo_pagamento"])
    dims = {"mes": "mes", "orgao": "__group0", "tipo_pagamento": "__group1"}
    cube = keyed.cube(*dims.values()).agg(
        *[(F.grouping(key) == 0).alias(f"by_{name}") for name, key in dims.items()],
        F.count_distinct("id_viagem").alias("qtd_viagens"), F.sum("n").alias("qtd_pagamentos"),
        F.sum("s").cast("decimal(20,2)").alias("total_pago"),
        F.min("nome_orgao_superior").alias("orgao"), F.min("tipo_pagamento").alias("tipo_pagamento"))

    def label(name: str):
        group = Window.partitionBy(f"by_{name}", dims[name])
        return F.when(F.col(f"by_{name}"), F.min(name).over(group)).alias(name)

    level = F.concat_ws(",", *[F.when(F.col(f"by_{name}"), F.lit(name)) for name in dims])
    return cube.select(level.alias("nivel"), "mes", label("orgao"), label("tipo_pagamento"),
                       "qtd_viagens", "qtd_pagamentos", "total_pago")


def stopovers_and_stays(legs: DataFrame) -> DataFrame:
    """Per destination state: arrivals, and whether the traveller passed through, stayed or ended the trip there.

    An arrival's departure is the earliest origin date among the trip's legs with the next higher
    sequence number. Without such a leg the trip ends there; without either date the arrival is
    undated; a departure after the arrival's day is a stay, else it is a stopover.
    """
    numbered = legs.filter(F.col("sequencia_trecho").isNotNull()).select(
        "id_viagem", F.col("sequencia_trecho").cast("bigint").alias("seq"), "origem_data", "destino_data", "destino_uf")
    leaving = F.struct("seq", F.min("origem_data").over(Window.partitionBy("id_viagem", "seq")).alias("data"))
    # Read from the last leg backwards, so the legs before a row in this order are the later ones.
    later = Window.partitionBy("id_viagem").orderBy(F.col("seq").desc()).rangeBetween(Window.unboundedPreceding, -1)
    arrivals = (numbered.withColumn("leaving", leaving).withColumn("next", F.min("leaving").over(later))
                .filter(F.col("destino_uf").isNotNull()))
    kind = (F.when(F.col("next").isNull(), "fins")
            .when(F.col("destino_data").isNull() | F.col("next.data").isNull(), "sem_data")
            .when(F.col("next.data") > F.col("destino_data"), "estadias").otherwise("escalas"))
    kinds = ["escalas", "estadias", "fins", "sem_data"]
    pre = arrivals.select("destino_uf", kind.alias("kind")).groupBy("destino_uf").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    merged = merge_spellings(pre, ["destino_uf"], ["label"], [
        F.sum("n").alias("chegadas"), *[F.sum(k).alias(k) for k in kinds]])
    return merged.select(F.col("label").alias("destino_uf"), "chegadas", *kinds)
