"""Everything recorded about some trips, looked up by trip id.

Silver is stored in order of the trip id, with Bloom filters. A lookup compares ids with constants, so the Parquet
reader skips every row group whose range or filter rules them out; a join with a list would read all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.operators.quality import union_all
from trilha.sources.catalog import Layers

IDS_PER_SCAN = 500
# What the dossier shows of each table: kind of record, date, detail and amount.
RECORDS = {
    "silver_viagem": ("viagem", "data_inicio", "situacao", "valor_total"),
    "silver_pagamento": ("pagamento", None, "tipo_pagamento", "valor"),
    "silver_passagem": ("passagem", "data_emissao", "meio_transporte", "valor_passagem"),
    "silver_trecho": ("trecho", "origem_data", "destino_cidade", None),
}


def equals_any(column: str, values: Sequence[str]) -> Column:
    """Whether the column equals one of the values. Each comparison stands by itself, since of a longer
    ``IN`` list only the smallest and largest value reach the Parquet reader."""
    terms = [F.col(column) == F.lit(v) for v in values]
    while len(terms) > 1:
        terms = [reduce(Column.__or__, terms[i : i + 2]) for i in range(0, len(terms), 2)]
    return terms[0] if terms else F.lit(False)


def store_for_lookup(layers: Layers, silver: dict[str, DataFrame]) -> None:
    """Store the Silver tables so that trips can be looked up by id."""
    layers.publish({table: silver[table] for table in RECORDS}, look_up_by="id_viagem")


def look_up(layers: Layers, table: str, ids: Iterable[str]) -> DataFrame:
    """The stored rows of the table for the given trip ids, each id counting once."""
    wanted = sorted({i.strip(" ") for i in ids})
    parts = [wanted[i : i + IDS_PER_SCAN] for i in range(0, len(wanted), IDS_PER_SCAN)] or [[]]
    return union_all([layers.table(table).filter(equals_any("id_viagem", part)) for part in parts])


def trip_dossier(layers: Layers, ids: Iterable[str]) -> DataFrame:
    """One row per stored record of the trips: their own, their payments, tickets and legs. Unknown ids have none."""
    ids = list(ids)
    return union_all([
        look_up(layers, table, ids).select(
            "id_viagem", F.lit(kind).alias("registro"), (F.col(day) if day else F.lit(None).cast("date")).alias("data"),
            F.col(detail).alias("detalhe"), (F.col(amount) if amount else F.lit(None)).cast("decimal(12,2)").alias("valor"))
        for table, (kind, day, detail, amount) in RECORDS.items()])
