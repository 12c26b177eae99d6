"""Travellers who are on two trips at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions.text import trim_spaces
from trilha.plans.silver import silver_trips


def double_travel_days(raw_viagem: DataFrame, traveller: tuple[str, ...] = ("cpf_viajante",), state: str = "realizada") -> DataFrame:
    """Per traveller: days of all trips made, calendar days away, and how many days count twice.

    ``traveller`` names the columns that together tell people apart; trips where one of them is blank belong to
    nobody. Days away come from a sweep over the trips by start date that adds what lies beyond the latest end so
    far. Trips that start on the same day are merged before the sweep, so a traveller has a row per start day at
    most, however many trips share a masked id.
    """
    days = silver_trips(raw_viagem, carry=tuple(c for c in traveller if c == "cpf_viajante"))
    made = days.filter((F.lower("situacao") == state) & (F.col("duracao_dias") >= 1)).select(
        *[trim_spaces(c).alias(c) for c in traveller], "data_inicio", "data_fim", "duracao_dias")
    for c in traveller:
        made = made.filter(F.col(c) != "")
    starts = made.groupBy(*traveller, "data_inicio").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("duracao_dias").alias("days"), F.max("data_fim").alias("until"))
    earlier = Window.partitionBy(*traveller).orderBy("data_inicio").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("data_inicio", F.date_add(F.max("until").over(earlier), 1))
    swept = starts.withColumn("new_days", F.greatest(F.datediff("until", begin) + 1, F.lit(0)))
    return swept.groupBy(*traveller).agg(
        F.sum("trips").alias("qtd_viagens"), F.sum("days").alias("dias_viagem"), F.sum("new_days").alias("dias_fora"),
    ).withColumn("dias_em_dobro", F.col("dias_viagem") - F.col("dias_fora"))
