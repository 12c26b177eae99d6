"""Raw -> Silver: clean and type the four entities.

Trips are the parent. Each child keeps only the rows whose trimmed trip id is
a Silver trip id (a left semi join); such orphans are the only rows a load
discards. Nothing is deduplicated: repeated raw rows stay repeated.

Every builder is one projection over the scan, so parsing, blank handling and
the derived columns fuse into a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions.parse import clean_column
from trilha.functions.text import blank_to_null, trim_spaces
from trilha.operators.keys import with_row_id
from trilha.schemas import AMOUNT, DATE, SILVER_COLUMNS, SURROGATE_KEYS, TOTAL_TYPE, UNSIGNED

# Columns Silver trips keep from Raw, in Silver order, still as text.
TRIP_KEPT_COLUMNS = [c for c, _, _ in SILVER_COLUMNS["silver_viagem"]]


def net_total(diarias: Column, passagens: Column, outros: Column, devolucao: Column) -> Column:
    """Per diem + tickets + other costs - refund, NULL counted as 0; decimal(12,2)."""
    z = F.lit(0).cast("decimal(10,2)")
    total = (F.coalesce(diarias, z) + F.coalesce(passagens, z) + F.coalesce(outros, z)
             - F.coalesce(devolucao, z))
    return total.cast(TOTAL_TYPE)


def duration_days(start: Column, end: Column) -> Column:
    """Inclusive days: same day is 1, NULL if a date is NULL, zero or less if reversed."""
    return (F.datediff(end, start) + F.lit(1)).cast("int")


def project_trip_columns(raw_viagem: DataFrame) -> DataFrame:
    """Raw trips on the sixteen columns Silver keeps, unchanged text."""
    return raw_viagem.select(*TRIP_KEPT_COLUMNS)


def silver_trips(raw_viagem: DataFrame, strict: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed trips with net total and inclusive duration; one row per raw row.

    Columns named in ``carry`` are passed on unchanged, before the Silver columns.
    """
    cleaned = raw_viagem.select(
        *carry, *[clean_column(c, k, strict) for c, k, _ in SILVER_COLUMNS["silver_viagem"]]
    )
    return cleaned.withColumns({
        "valor_total": net_total(F.col("valor_diarias"), F.col("valor_passagens"),
                                 F.col("valor_outros_gastos"), F.col("valor_devolucao")),
        "duracao_dias": duration_days(F.col("data_inicio"), F.col("data_fim")),
    })


def trip_ids(raw_viagem: DataFrame) -> DataFrame:
    """The set of Silver trip ids, trimmed raw ids (one column ``id_viagem``)."""
    return raw_viagem.select(trim_spaces("id_viagem").alias("id_viagem"))


def known_children(raw_child: DataFrame, raw_viagem: DataFrame) -> DataFrame:
    """Raw child rows whose trimmed trip id is a Silver trip id."""
    ids = trip_ids(raw_viagem)
    return raw_child.join(ids, trim_spaces(raw_child["id_viagem"]) == ids["id_viagem"], "left_semi")


def silver_children(raw_child: DataFrame, raw_viagem: DataFrame, table: str,
                    strict: bool = True, with_ids: bool = True, drop_orphans: bool = True) -> DataFrame:
    """Silver rows of child ``table`` from raw child rows whose trip is in ``raw_viagem``.

    ``raw_viagem`` only needs an ``id_viagem`` column; it may be raw trips or
    any set of trip ids.

    With ``drop_orphans=False`` the orphan rows are kept, for plans that
    inner-join the rows to trips anyway (the semi join would be a second join
    on the same key). Values are then parsed leniently, since orphans must not
    fail a job, and the column ``__unparsed`` counts the values of the row that
    did not parse; such plans must fail when a row that reaches a trip has any.
    """
    key = SURROGATE_KEYS[table]
    # Ids are taken on the scan, before the semi join shuffles rows around.
    src = with_row_id(raw_child, key) if with_ids else raw_child
    ids = [F.col(key)] if with_ids else []
    if drop_orphans:
        kept = known_children(src, raw_viagem)
        return kept.select(*ids, *[clean_column(c, k, strict) for c, k, _ in SILVER_COLUMNS[table]])
    typed = [(c, k) for c, k, _ in SILVER_COLUMNS[table] if k in (AMOUNT, DATE, UNSIGNED)]
    unparsed = sum((F.when(blank_to_null(c).isNotNull() & clean_column(c, k, strict=False).isNull(), 1)
                    .otherwise(0) for c, k in typed), F.lit(0))
    return src.select(*ids, *[clean_column(c, k, strict=False) for c, k, _ in SILVER_COLUMNS[table]],
                      unparsed.alias("__unparsed"))


def silver_payments(raw_pagamento: DataFrame, raw_viagem: DataFrame,
                    strict: bool = True, with_ids: bool = True) -> DataFrame:
    return silver_children(raw_pagamento, raw_viagem, "silver_pagamento", strict, with_ids)


def silver_tickets(raw_passagem: DataFrame, raw_viagem: DataFrame,
                   strict: bool = True, with_ids: bool = True) -> DataFrame:
    return silver_children(raw_passagem, raw_viagem, "silver_passagem", strict, with_ids)


def silver_legs(raw_trecho: DataFrame, raw_viagem: DataFrame,
                strict: bool = True, with_ids: bool = True) -> DataFrame:
    return silver_children(raw_trecho, raw_viagem, "silver_trecho", strict, with_ids)


def build_silver(raw: dict[str, DataFrame], strict: bool = True, with_ids: bool = True,
                 drop_orphans: bool = True) -> dict[str, DataFrame]:
    """All four Silver tables from the four Raw tables, keyed by Silver table name.

    ``drop_orphans=False`` keeps children of unknown trips; see ``silver_children``.
    """
    v = raw["raw_viagem"]
    tables = {"silver_viagem": silver_trips(v, strict)}
    for raw_table, table in (("raw_pagamento", "silver_pagamento"), ("raw_passagem", "silver_passagem"),
                             ("raw_trecho", "silver_trecho")):
        tables[table] = silver_children(raw[raw_table], v, table, strict, with_ids, drop_orphans)
    return tables
