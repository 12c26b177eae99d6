"""Layer jobs: extract to Raw, transform to Silver, publish Gold, answer the questions.

Each job reads whole tables and writes through ``Layers``, whose publishing into
new folders keeps a failed run from changing what readers see. Every job can be
rerun from the start: writes replace, never append, and validation runs before
anything is published.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions.text import group_key_sql, short_trip_label
from trilha.operators import quality
from trilha.operators.joins import checked_broadcast
from trilha.operators.quality import union_all
from trilha.operators.ranking import with_position
from trilha.plans import analytics
from trilha.plans.silver import build_silver, known_children, silver_children, silver_trips, trip_ids
from trilha.schemas import (
    GOLD_TABLE,
    GOLD_VIEW,
    MEMBER_TABLES,
    RAW_COLUMNS,
    SILVER_OF_RAW,
    SURROGATE_KEYS,
    export_members,
    raw_schema,
    silver_schema,
)
from trilha.sources.archives import CHUNK_BYTES, member_records
from trilha.sources.catalog import Layers


class ValidationError(RuntimeError):
    """Raised when Silver constraints fail; nothing was published."""


# ---------------------------------------------------------------- Raw

def create_layers(layers: Layers) -> DataFrame:
    """Create the database and replace the eight Raw and Silver tables with empty ones.

    Returns one row per table: its columns with their types, and its rows before and after.
    """
    spark = layers.spark
    schemas = {t: raw_schema(t) for t in RAW_COLUMNS} | {s: silver_schema(s) for s in SILVER_OF_RAW.values()}
    before = {t: layers.table(t).count() if layers.exists(t) else 0 for t in schemas}
    layers.publish({t: spark.createDataFrame([], schema) for t, schema in schemas.items()}, bucket_by=silver_buckets(layers))
    return union_all([layers.table(t).agg(
        F.lit(t).alias("table_name"), F.lit(", ".join(f"{c.name} {c.dataType.simpleString()}" for c in layers.table(t).schema)).alias("colunas"),
        F.lit(before[t]).cast("long").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")) for t in schemas])


def load_raw(layers: Layers, raw: dict[str, DataFrame]) -> DataFrame:
    """Write the four given Raw tables unchanged, replacing earlier contents; rows per table."""
    layers.publish({t: raw[t].select(*RAW_COLUMNS[t]) for t in RAW_COLUMNS})
    return stored_counts(layers, list(RAW_COLUMNS), "raw_table")


def stored_counts(layers: Layers, tables: list[str], name: str = "table_name") -> DataFrame:
    return union_all([layers.table(t).agg(F.lit(t).alias(name), F.count(F.lit(1)).alias("rows"))
                      for t in tables])


def checked_member_table(archives: DataFrame, member: str, keep_file_id: bool = False,
                         chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Raw rows of ``member`` over all archives; a record or header of the wrong width fails the job.

    With ``keep_file_id`` the source archive's ``file_id`` is kept as a last column.
    """
    return checked_records(member_records(archives, member, chunk_bytes), member, keep_file_id)


def checked_records(recs: DataFrame, member: str, keep_file_id: bool = False) -> DataFrame:
    """Parsed records of ``member`` bound by position to the columns of its Raw table, without header rows."""
    cols = RAW_COLUMNS[MEMBER_TABLES[member.split("_", 1)[1]]]
    expected = len(cols)
    ok = F.size("fields") == F.lit(expected)
    guard = F.raise_error(F.format_string(
        f"{member} of archive %s, chunk %s, record %s: %s fields, expected {expected}",
        F.col("file_id"), F.col("chunk_no"), F.col("record_no"), F.size("fields")))
    first = F.when(ok, F.col("fields")[0]).otherwise(guard)
    checked = recs.select("is_header", first.alias(cols[0]),
                          *[F.col("fields")[i].alias(c) for i, c in enumerate(cols) if i > 0],
                          *(["file_id"] if keep_file_id else []))
    return checked.filter(~F.col("is_header")).drop("is_header")


def raw_from_archives(archives: DataFrame, year: int = 2025) -> dict[str, DataFrame]:
    """The four Raw tables parsed from every archive of an export year, bound by position."""
    return {table: checked_member_table(archives, member) for member, table in export_members(year).items()}


def ingest_archives(layers: Layers, archives: DataFrame, year: int = 2025) -> DataFrame:
    """Unzip every archive, parse its members as text and replace the four Raw tables."""
    layers.publish(raw_from_archives(archives, year))
    return stored_counts(layers, list(RAW_COLUMNS), "raw_table")


def stored_raw(layers: Layers) -> dict[str, DataFrame]:
    return {t: layers.table(t) for t in RAW_COLUMNS}


# ---------------------------------------------------------------- Silver

def known_raw_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw rows that reach each Silver table: all trips, children of known trips."""
    v = raw["raw_viagem"]
    return {s: (v if r == "raw_viagem" else known_children(raw[r], v)) for r, s in SILVER_OF_RAW.items()}


def validation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Every Silver constraint over the Silver tables the raw tables would produce."""
    silver = build_silver(raw, strict=False, with_ids=False)
    return quality.validate_silver(silver, known_raw_rows(raw))


def assert_valid(report: DataFrame) -> None:
    failed = [r for r in report.filter(F.col("violations") > 0).collect()]
    if failed:
        detail = "; ".join(f"{r.check_name} {r.table_name}.{r.column_name}: {r.violations}" for r in failed)
        raise ValidationError(f"Silver not published, constraint violations: {detail}")


def gated_silver(layers: Layers, raw: dict[str, DataFrame], **limits: float) -> DataFrame:
    """Publish Silver only if every quality test stays within its limit; returns all tests either way.

    The limits are those of ``quality.quality_gate``. Silver constraints hold as in any reload: data
    that passes the tests but breaks one is not published either, and a warning names what it breaks.
    """
    tests = layers.write("silver_testes", quality.quality_gate(raw, build_silver(raw, with_ids=False), **limits))
    if tests.filter(~F.col("aprovado")).isEmpty():
        try:
            assert_valid(validation_report(raw))
        except ValidationError as broken:
            warnings.warn(f"all quality tests passed, but {broken}", stacklevel=2)
        else:
            layers.publish(build_silver(raw, strict=True, with_ids=True), bucket_by=silver_buckets(layers))
    return tests


def reload_silver(layers: Layers, raw: dict[str, DataFrame]) -> DataFrame:
    """Rebuild, validate and publish the four Silver tables; returns the row reconciliation."""
    assert_valid(validation_report(raw))
    layers.publish(build_silver(raw, strict=True, with_ids=True), bucket_by=silver_buckets(layers))
    return quality.reconcile_counts(raw, stored_silver(layers))


def silver_buckets(layers: Layers) -> dict[str, tuple[list[str], int]]:
    """Silver tables are stored bucketed by trip id, so joins between them do not shuffle."""
    n = layers.silver_buckets()
    return {s: (["id_viagem"], n) for s in SILVER_OF_RAW.values()} if n > 0 else {}


def stored_silver(layers: Layers) -> dict[str, DataFrame]:
    return {s: layers.table(s) for s in SILVER_OF_RAW.values()}


# ---------------------------------------------------------------- Gold

def gold_view_sql(database: str) -> str:
    """The Gold aggregate as SQL over the stored Silver tables of ``database``."""
    g = group_key_sql("v.nome_orgao_superior")
    return f"""
WITH per_trip AS (
  SELECT id_viagem, count(1) AS n, sum(valor) AS s, count(valor) AS c
  FROM {database}.silver_pagamento GROUP BY id_viagem),
paid AS (
  SELECT v.id_viagem, v.nome_orgao_superior AS nome, {g} AS g, p.n, p.s, p.c
  FROM {database}.silver_viagem v JOIN per_trip p ON v.id_viagem = p.id_viagem),
per_group AS (
  SELECT g, count(DISTINCT id_viagem) AS qtd_viagens, sum(n) AS qtd_pagamentos, sum(s) AS s, sum(c) AS c
  FROM paid GROUP BY g),
labels AS (
  SELECT DISTINCT g, min(nome) OVER (PARTITION BY g) AS orgao
  FROM (SELECT g, nome FROM paid GROUP BY g, nome))
SELECT l.orgao AS orgao, a.qtd_viagens, a.qtd_pagamentos,
       CAST(a.s AS DECIMAL(20,2)) AS total_pago,
       try_divide(CAST(a.s AS DOUBLE), CAST(nullif(a.c, 0) AS DOUBLE)) AS ticket_medio
FROM per_group a JOIN labels l ON a.g <=> l.g"""


def gold_table(layers: Layers, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Materialise the per-agency paid-spending aggregate; returns it read back."""
    return layers.write(GOLD_TABLE, analytics.agency_spend(trips, payments))


def gold_view(layers: Layers) -> DataFrame:
    """Create or replace the always-current Gold view over the stored Silver tables."""
    return layers.create_view(GOLD_VIEW, gold_view_sql(layers.database))


def monthly_spend(layers: Layers, trips: DataFrame, table: str = "gold_gasto_mensal") -> DataFrame:
    """Trips and net cost per start month and agency, stored partitioned by month."""
    out = layers.write(table, analytics.monthly_agency_spend(trips), partition_by=["mes"])
    return out.select("mes", "orgao", "qtd_viagens", "custo_total")


# ---------------------------------------------------------------- the seven questions

def seven_answers(layers: Layers, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven question results; q7 reads the stored Gold table."""
    trips, pays, legs = silver["silver_viagem"], silver["silver_pagamento"], silver["silver_trecho"]
    return {
        "q1": analytics.top_agencies_by_cost(trips),
        "q2": analytics.costliest_destinations(legs, trips),
        "q3": analytics.longest_trips(trips),
        "q4": analytics.payment_types(pays),
        "q5": analytics.transport_modes(legs),
        "q6": analytics.top_destination_states(legs),
        "q7": analytics.top_paying_agencies(layers.table(GOLD_TABLE)),
    }


def store_answers(layers: Layers, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Answer each question once and keep the answers as tables ``resposta_q1`` to ``resposta_q7``."""
    answers = seven_answers(layers, silver)
    layers.publish({f"resposta_{q}": df for q, df in answers.items()})
    return {q: layers.table(f"resposta_{q}") for q in answers}


def leading_row_specs() -> dict[str, tuple]:
    """(answer column, value column, ranking order) of each question's leading row."""
    return {
        "q1": ("orgao", "custo_total", analytics.cost_order()),
        "q2": ("destino", "custo_medio", [F.col("custo_medio").desc_nulls_last(), F.col("destino").asc()]),
        "q3": ("id_viagem", "duracao_dias", analytics.longest_order()),
        "q4": ("tipo_pagamento", "valor_medio",
               [F.col("valor_medio").desc_nulls_last(), F.col("tipo_pagamento").asc()]),
        "q5": ("meio_transporte", "qtd_trechos", [F.col("qtd_trechos").desc(), F.col("meio_transporte").asc()]),
        "q6": ("destino_uf", "qtd_trechos", analytics.state_order()),
        "q7": ("orgao", "total_pago", analytics.gold_order()),
    }


def leading_rows(answers: dict[str, DataFrame], questions: list[str]) -> DataFrame:
    """The first row of each ranking as (question, answer, value)."""
    specs = leading_row_specs()
    return union_all([analytics.first_answer(q, answers[q], specs[q][2], specs[q][0], specs[q][1])
                      for q in questions])


def chart_bars(answers: dict[str, DataFrame]) -> DataFrame:
    """The bars of the report's charts for questions two to seven: label, value and drawing position.

    Horizontal charts are drawn from the bottom, so their rankings are reversed and the leader comes last.
    """
    labels = {"q3": short_trip_label("id_viagem", "nome_orgao_superior"), "q7": F.left("orgao", F.lit(45))}
    values = {"q7": F.col("total_pago").cast("double") / F.lit(1_000_000.0)}
    frames = []
    for question, (answer, value, order) in leading_row_specs().items():
        if question not in answers:
            continue
        ranked = with_position(answers[question], order)
        if question not in ("q4", "q5"):
            ranked = ranked.withColumn("posicao", F.count(F.lit(1)).over(Window.partitionBy()) - F.col("posicao") + F.lit(1))
        frames.append(ranked.select(
            F.lit(question).alias("question"), F.col("posicao").cast("int").alias("ordem"),
            labels.get(question, F.col(answer)).alias("rotulo"),
            values.get(question, F.col(value)).cast("double").alias("valor")))
    return union_all(frames)


def spend_dashboard(layers: Layers, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Store the payments by month, agency and type with all subtotals as the Gold table ``gold_painel``."""
    return layers.write("gold_painel", analytics.spend_cube(trips, payments))


def analyse_layers(layers: Layers) -> DataFrame:
    """Build Gold table and view from stored Silver, answer the seven questions, report leading rows."""
    silver = stored_silver(layers)
    gold_table(layers, silver["silver_viagem"], silver["silver_pagamento"])
    gold_view(layers)
    answers = store_answers(layers, silver)
    return leading_rows(answers, list(answers))


def run_all_layers(layers: Layers, archives: DataFrame, year: int = 2025) -> DataFrame:
    """Archives -> Raw -> Silver -> Gold -> seven answers; returns the published table sizes."""
    create_layers(layers)
    ingest_archives(layers, archives, year)
    reload_silver(layers, stored_raw(layers))
    silver = stored_silver(layers)
    gold_table(layers, silver["silver_viagem"], silver["silver_pagamento"])
    gold_view(layers)
    store_answers(layers, silver)
    return stored_counts(layers, [*RAW_COLUMNS, *SILVER_OF_RAW.values(), GOLD_TABLE])


# ---------------------------------------------------------------- incremental merge

def incremental_silver_merge(layers: Layers, archives: DataFrame, year: int = 2025) -> DataFrame:
    """Upsert the trips of new archives, and their children, into the stored Silver tables.

    A new trip replaces the stored trip with the same id, and the replaced trip's
    old children go with it. New child rows are kept when their trip exists
    after the merge. New child ids start above the largest stored id, so they
    never collide with kept rows. The archives are first stored as parsed, in
    tables ``entrega_*``, so that the ids come from a scan and stay the same when a
    task is retried. The merged tables and the widths of the new raw values are
    validated, then the tables are published together.
    """
    before = stored_silver(layers)
    counts_before = {t: df.count() for t, df in before.items()}
    parsed = raw_from_archives(archives, year)
    layers.publish({f"entrega_{table}": rows for table, rows in parsed.items()})
    new_raw = {table: layers.table(f"entrega_{table}") for table in parsed}

    # The delivery is small next to stored Silver: its trip ids are broadcast after a size check,
    # so the stored tables stream through the anti joins without being shuffled.
    new_trips = silver_trips(new_raw["raw_viagem"])
    new_ids = checked_broadcast(trip_ids(new_raw["raw_viagem"]).distinct())
    kept_trips = before["silver_viagem"].join(new_ids, "id_viagem", "left_anti")
    merged = {"silver_viagem": kept_trips.unionByName(new_trips)}
    merged_ids = merged["silver_viagem"].select("id_viagem")
    arriving = {"silver_viagem": new_raw["raw_viagem"]}

    for raw_table, silver_table in SILVER_OF_RAW.items():
        if silver_table == "silver_viagem":
            continue
        key = SURROGATE_KEYS[silver_table]
        old = before[silver_table]
        offset = old.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        kept = old.join(new_ids, "id_viagem", "left_anti")
        # Trips the new child rows point at, looked up with the (small) set of their ids.
        child_ids = checked_broadcast(trip_ids(new_raw[raw_table]).distinct())
        reachable = merged_ids.join(child_ids, "id_viagem", "left_semi")
        arriving[silver_table] = known_children(new_raw[raw_table], reachable)
        fresh = silver_children(new_raw[raw_table], reachable, silver_table)
        fresh = fresh.withColumn(key, F.col(key) + F.lit(offset))
        merged[silver_table] = kept.unionByName(fresh)

    assert_valid(quality.check_type_bounds(arriving).withColumn("check_name", F.lit("type_bounds")))
    assert_valid(quality.validate_silver(merged, {}))
    layers.publish(merged, bucket_by=silver_buckets(layers))
    after = stored_silver(layers)
    return union_all([after[t].agg(F.lit(t).alias("table_name"), F.lit(counts_before[t]).alias("rows_before"),
                                   F.count(F.lit(1)).alias("rows_after")) for t in after])
