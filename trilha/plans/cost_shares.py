"""What each destination really cost: every trip's total is shared among the places it went to, to the cent.

Counting a trip's whole total for each of its destinations, as a ranking by mean does, adds up to more than was
spent. Here a trip's cents are split in proportion to the per diems of its legs, and the cents that
rounding leaves over go to the largest remainders, so the shares of all trips add up to their totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.operators.collated import group_columns, group_names
from trilha.operators.joins import checked_broadcast
from trilha.plans.analytics import DEST_KEYS, DEST_LABELS
from trilha.schemas import TOTAL_TYPE
from trilha.sources.catalog import Layers

SHARES = "gold_custo_viagem_destino"


def split_cents(rows: DataFrame, group: str, amount: str, weight: str, order: list[str], share: str) -> DataFrame:
    """Add ``share``: the part of the group's ``amount`` that falls to each row, in proportion to ``weight``.

    Amounts and weights have two decimals, and the rows of a group carry the same amount. Shares are cut
    to whole cents towards zero; the cents still missing go one each to the largest cut-off parts, ties by ``order``.
    Groups without any weight are shared equally.
    """
    same = Window.partitionBy(group)
    whole = lambda c: (F.abs(F.col(c)) * 100).cast("decimal(18,0)")
    weighed = rows.withColumn("__any", F.sum(weight).over(same) > 0).withColumns({
        "__weight": F.when(F.col("__any"), whole(weight)).otherwise(F.lit(1).cast("decimal(18,0)")), "__cents": whole(amount)})
    parts = weighed.withColumn("__all", F.sum("__weight").over(same).cast("decimal(19,0)")).withColumns({
        "__share": F.expr("(__cents * __weight) div __all"), "__rest": F.expr("(__cents * __weight) % __all")})
    missing = F.col("__cents") - F.sum("__share").over(same)
    place = F.row_number().over(same.orderBy(F.col("__rest").desc(), *order))
    cents = F.col("__share") + F.when(place <= missing, 1).otherwise(0)
    return parts.withColumn(share, (F.signum(F.col(amount)).cast("int") * cents / 100).cast(TOTAL_TYPE)).select(*rows.columns, share)


def trip_destinations(legs: DataFrame) -> DataFrame:
    """One row per trip and destination group, with the destination's labels and the sum of its legs' per diems."""
    zero = F.lit(0).cast("decimal(10,2)")
    gone = legs.filter(F.col("destino_cidade").isNotNull() & F.col("destino_uf").isNotNull()).select("*", *group_columns(DEST_KEYS))
    groups = group_names(DEST_KEYS)
    labels = gone.groupBy(*groups).agg(*[F.min(k).alias(n) for k, n in zip(DEST_KEYS, DEST_LABELS)])
    per_trip = gone.groupBy("id_viagem", *groups).agg(F.sum(F.greatest(F.coalesce("numero_diarias", zero), zero)).cast("decimal(18,2)").alias("diarias"))
    return per_trip.join(checked_broadcast(labels), groups).drop(*groups)


def destination_shares(legs: DataFrame, trips: DataFrame) -> DataFrame:
    """Every trip's total shared among its destinations; trips without any have one row without city and state.

    A trip id that occurs again counts as one trip with all its totals.
    """
    totals = trips.groupBy("id_viagem").agg(F.sum("valor_total").cast(TOTAL_TYPE).alias("valor_total"))
    gone = totals.join(trip_destinations(legs), "id_viagem", "left").withColumn("diarias", F.coalesce("diarias", F.lit(0).cast("decimal(18,2)")))
    shared = split_cents(gone, "id_viagem", "valor_total", "diarias", DEST_LABELS, "parcela")
    return shared.select("id_viagem", F.col("cidade_label").alias("destino_cidade"), F.col("uf_label").alias("destino_uf"), "parcela")


def cost_by_destination(layers: Layers, legs: DataFrame, trips: DataFrame) -> DataFrame:
    """Store the share of every trip and destination, and add the shares up for each destination."""
    return layers.write(SHARES, destination_shares(legs, trips)).groupBy("destino_cidade", "destino_uf").agg(
        F.count(F.lit(1)).alias("qtd_viagens"), F.sum("parcela").cast("decimal(22,2)").alias("custo"))
