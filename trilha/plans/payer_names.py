"""Payments credited to agencies although the payer's name was typed with mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.functions.text import group_key


def nearest_names(names: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each ``key`` of ``names`` within ``max_edits`` of a ``key`` of ``known``: the nearest one's ``label``.

    Edits insert, delete or replace one character; ties go to the smallest label. A known name is cut into one
    piece more than there may be edits, so one piece at least survives them, shifted by as many characters at most. Only
    names that share such a piece with a known name of fitting length are compared.
    """
    pieces = max_edits + 1
    cut = lambda part: F.floor(F.col("size") * part / pieces).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    known_pieces = known.select("key", "label", F.length("key").alias("size"), parts).select(
        F.col("key").alias("known_key"), "label", "size", "part",
        F.substring("key", cut(F.col("part")) + 1, cut(F.col("part") + 1) - cut(F.col("part"))).alias("piece"))

    length = F.length("key")
    sizes = F.explode(F.sequence(F.greatest(length - max_edits, F.lit(0)), length + max_edits)).alias("size")
    shifts = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift")
    at = cut(F.col("part")) + F.col("shift")
    own_pieces = names.select("key", sizes).select("*", parts).select("*", shifts).filter(at >= 0).select(
        "key", "size", "part", F.substring("key", at + 1, cut(F.col("part") + 1) - cut(F.col("part"))).alias("piece"))

    pairs = own_pieces.join(known_pieces, ["size", "part", "piece"]).select("key", "known_key", "label").distinct()
    edits = pairs.withColumn("edits", F.levenshtein("key", "known_key", max_edits)).filter(F.col("edits") >= 0)
    return edits.groupBy("key").agg(F.min(F.struct("edits", "label"))["label"].alias("label"))


def payments_by_nearest_agency(trips: DataFrame, payments: DataFrame, max_edits: int = 2) -> DataFrame:
    """Per agency: spellings of its payers, their payments and amount paid, allowing for typing mistakes.

    Agencies are the parent agencies of trips, ignoring case and accents. Payments whose payer is unknown or like no
    agency are one row without ``orgao``. Names are compared once per spelling, not per payment.
    """
    named = trips.select(F.col("nome_orgao_superior").alias("label")).filter("label <> ''").distinct()
    agencies = named.groupBy(group_key("label").alias("key")).agg(F.min("label").alias("label"))
    spellings = payments.groupBy("nome_orgao_pagador").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("paid")).withColumn("key", group_key("nome_orgao_pagador"))
    nearest = nearest_names(spellings.select("key").dropna().distinct(), agencies, max_edits)
    credited = spellings.join(nearest, "key", "left").select("label", "nome_orgao_pagador", "n", "paid")
    without = agencies.select("label", F.lit(None).cast("string").alias("nome_orgao_pagador"), F.lit(0).alias("n"), F.lit(None).alias("paid"))
    return credited.unionByName(without).groupBy(F.col("label").alias("orgao")).agg(
        F.count("nome_orgao_pagador").alias("grafias"), F.sum("n").alias("qtd_pagamentos"), F.sum("paid").cast("decimal(20,2)").alias("total_pago"))
