"""Tickets that cost far more than is usual for their route."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.operators.collated import group_names, with_group_columns

ROUTE = ("meio_transporte", "uf_origem_ida", "uf_destino_ida")


def overpriced_tickets(tickets: DataFrame, factor: float = 3, min_tickets: int = 30) -> DataFrame:
    """Tickets above ``factor`` times the median price of their route, on routes with ``min_tickets`` or more.

    A route is a means of transport and the states of departure and arrival, ignoring case and accents. The
    median is exact: prices are counted first, so a route brings one row per different price, not per ticket.
    """
    priced = with_group_columns(tickets.dropna(subset=[*ROUTE, "valor_passagem"]), ROUTE)
    keys = group_names(ROUTE)
    prices = priced.groupBy(*keys, "valor_passagem").agg(F.count(F.lit(1)).alias("tickets"))
    usual = prices.groupBy(*keys).agg(
        F.percentile("valor_passagem", F.lit(0.5), F.col("tickets")).alias("mediana"), F.sum("tickets").alias("qtd_passagens"),
    ).filter(F.col("qtd_passagens") >= min_tickets)
    # Twice the median is a whole number of cents; as a decimal it keeps a price at the limit out of the list.
    limit = F.round(F.col("mediana") * 2, 2).cast("decimal(12,2)") * F.lit(Decimal(str(factor)))
    return priced.join(usual, keys).filter(F.col("valor_passagem") * 2 > limit).select(
        "id_viagem", *ROUTE, "valor_passagem", "mediana", "qtd_passagens")
