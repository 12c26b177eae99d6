"""Constraint checks and data-quality profiles.

Parquet tables enforce none of the Silver constraints, so they are checked by
jobs that return violations as rows. Per-column checks of one table are
computed together in a single aggregation pass and then unpivoted with
``stack``; key checks (primary key, unique pair, foreign key) are hash
aggregations or anti joins over the key columns only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions.parse import clean_column, parse_amount, parse_date, parse_unsigned
from trilha.functions.text import blank_to_null, group_key, trim_spaces
from trilha.operators.ranking import share_pct
from trilha.schemas import (
    AMOUNT,
    DATE,
    NON_NEGATIVE_COLUMNS,
    NOT_NULL_COLUMNS,
    RAW_COLUMNS,
    REQUIRED,
    SILVER_COLUMNS,
    SILVER_OF_RAW,
    TEXT,
    UNSIGNED,
)

RAW_OF_SILVER = {s: r for r, s in SILVER_OF_RAW.items()}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long(one_row: DataFrame, table: str, labels: list[str], value_name: str,
          key_name: str = "column_name") -> DataFrame:
    """Unpivot a one-row frame of counters named ``c0..cn`` into (table_name, key, value) rows."""
    if not labels:
        return one_row.sparkSession.createDataFrame(
            [], f"table_name string, {key_name} string, {value_name} bigint")
    pairs = ", ".join(f"'{lab}', c{i}" for i, lab in enumerate(labels))
    return one_row.selectExpr(f"'{table}' AS table_name",
                              f"stack({len(labels)}, {pairs}) AS ({key_name}, {value_name})")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# ---------------------------------------------------------------- raw text profiles

def trim_required(raw: dict[str, DataFrame]) -> DataFrame:
    """Per required column: values changed by trimming and values that are blank."""
    frames = []
    for silver, cols in SILVER_COLUMNS.items():
        table = RAW_OF_SILVER[silver]
        req = [c for c, k, _ in cols if k == REQUIRED]
        df = raw[table]
        aggs = []
        for c in req:
            aggs += [_count_if(F.col(c) != trim_spaces(c)), _count_if(trim_spaces(c) == F.lit(""))]
        row = df.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
        exprs = ", ".join(f"'{c}', c{2 * i}, c{2 * i + 1}" for i, c in enumerate(req))
        frames.append(row.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(req)}, {exprs}) AS (column_name, padded_rows, blank_rows)"))
    return union_all(frames)


def blank_to_null_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per optional Silver-bound column: raw values that are blank after trimming."""
    frames = []
    for silver, cols in SILVER_COLUMNS.items():
        table = RAW_OF_SILVER[silver]
        opt = [c for c, k, _ in cols if k != REQUIRED]
        row = raw[table].agg(*[_count_if(trim_spaces(c) == F.lit("")).alias(f"c{i}") for i, c in enumerate(opt)])
        frames.append(_long(row, table, opt, "null_rows"))
    return union_all(frames)


def row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows of each raw table, repeated rows included."""
    return union_all([raw[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
                      for t in RAW_COLUMNS])


def _distinct_texts(raw: dict[str, DataFrame], kind: str) -> DataFrame:
    """Distinct trimmed non-blank texts of every column of ``kind``, reading each table once."""
    frames = []
    for silver, cols in SILVER_COLUMNS.items():
        picked = [c for c, k, _ in cols if k == kind]
        if picked:
            texts = F.explode(F.array(*[blank_to_null(c) for c in picked])).alias("texto")
            frames.append(raw[RAW_OF_SILVER[silver]].select(texts))
    return union_all(frames).filter(F.col("texto").isNotNull()).distinct()


def distinct_amounts(raw: dict[str, DataFrame]) -> DataFrame:
    """Every distinct trimmed non-blank amount text with its parsed value."""
    return _distinct_texts(raw, AMOUNT).select("texto", parse_amount("texto").alias("valor"))


def distinct_dates(raw: dict[str, DataFrame]) -> DataFrame:
    """Every distinct trimmed non-blank date text with its parsed date."""
    return _distinct_texts(raw, DATE).select("texto", parse_date("texto").alias("data"))


def distinct_sequences(raw_trecho: DataFrame) -> DataFrame:
    """Every distinct trimmed non-blank leg sequence text with its parsed value."""
    t = raw_trecho.select(blank_to_null("sequencia_trecho").alias("texto")).filter(
        F.col("texto").isNotNull()).distinct()
    return t.select("texto", parse_unsigned("texto").alias("sequencia"))


# ---------------------------------------------------------------- Silver constraints

def type_bound_flags(table: str) -> list[tuple[str, Column]]:
    """(column, violation condition) over raw text for every column of a Silver table.

    Text columns must fit their width in characters; typed columns must parse
    (an amount must also fit decimal(10,2), a sequence a 32-bit int).
    """
    out = []
    for c, kind, width in SILVER_COLUMNS[table]:
        t = trim_spaces(c) if kind == REQUIRED else blank_to_null(c)
        if kind in (REQUIRED, TEXT):
            bad = F.length(t) > F.lit(width)
        elif kind == DATE:
            bad = t.isNotNull() & parse_date(c).isNull()
        elif kind == AMOUNT:
            bad = t.isNotNull() & parse_amount(c).isNull()
        elif kind == UNSIGNED:
            bad = t.isNotNull() & parse_unsigned(c).isNull()
        else:
            raise ValueError(kind)
        out.append((c, F.coalesce(bad, F.lit(False))))
    return out


def broken_row(table: str) -> Column:
    """Whether a raw row breaks any column constraint of the Silver table it would reach."""
    kinds = {c: k for c, k, _ in SILVER_COLUMNS[table]}
    value = lambda c: clean_column(c, kinds[c], strict=False)
    tests = [bad for _, bad in type_bound_flags(table)]
    tests += [value(c).isNull() for t, c in NOT_NULL_COLUMNS if t == table]
    tests += [F.coalesce(value(c) < 0, F.lit(False)) for t, c in NON_NEGATIVE_COLUMNS if t == table]
    return reduce(lambda a, b: a | b, tests)


def check_type_bounds(known_raw: dict[str, DataFrame]) -> DataFrame:
    """Per Silver table and column with violations: values that fail to parse or exceed their width.

    ``known_raw`` maps Silver table names to the raw rows that reach them
    (orphans already dropped).
    """
    frames = []
    for table, df in known_raw.items():
        flags = type_bound_flags(table)
        row = df.agg(*[F.count_if(b).alias(f"c{i}") for i, (_, b) in enumerate(flags)])
        frames.append(_long(row, table, [c for c, _ in flags], "violations"))
    return union_all(frames).filter(F.col("violations") > 0)


def check_not_null(silver: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in SILVER_COLUMNS:
        cols = [c for t, c in NOT_NULL_COLUMNS if t == table]
        if cols:
            row = silver[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
            frames.append(_long(row, table, cols, "null_rows"))
    return union_all(frames)


def check_non_negative(silver: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in SILVER_COLUMNS:
        cols = [c for t, c in NON_NEGATIVE_COLUMNS if t == table]
        if cols:
            row = silver[table].agg(*[_count_if(F.col(c) < 0).alias(f"c{i}") for i, c in enumerate(cols)])
            frames.append(_long(row, table, cols, "negative_rows"))
    return union_all(frames)


def check_primary_key(trips: DataFrame, key: str = "id_viagem") -> DataFrame:
    """Keys held by more than one row, with how many."""
    return trips.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_unique_leg_sequence(legs: DataFrame) -> DataFrame:
    """(trip, sequence) pairs held by more than one leg; NULL sequences are exempt."""
    return (legs.filter(F.col("sequencia_trecho").isNotNull())
            .groupBy("id_viagem", "sequencia_trecho").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def foreign_key_violations(child: DataFrame, trips: DataFrame) -> DataFrame:
    """Per child trip id that is no trip: how many child rows carry it.

    Children are reduced to one row per trip id before the anti join, so the
    join moves distinct ids, not rows.
    """
    per_id = child.groupBy("id_viagem").agg(F.count(F.lit(1)).alias("rows"))
    ids = trips.select(F.col("id_viagem").alias("__trip"))
    return per_id.join(ids, per_id["id_viagem"].eqNullSafe(ids["__trip"]), "left_anti")


def column_checks(table: str, df: DataFrame, from_raw: bool) -> DataFrame:
    """not_null, non_negative and type_bounds of one Silver table in a single aggregation pass.

    With ``from_raw`` the rows are the raw text that reaches the table, parsed
    leniently here, so type bounds can be judged on the text; otherwise they
    are stored Silver rows and type bounds are not computed.
    """
    kinds = {c: k for c, k, _ in SILVER_COLUMNS[table]}

    def value(c: str) -> Column:
        return clean_column(c, kinds[c], strict=False) if from_raw else F.col(c)

    checks = [("not_null", c, F.count_if(value(c).isNull())) for t, c in NOT_NULL_COLUMNS if t == table]
    checks += [("non_negative", c, _count_if(value(c) < 0)) for t, c in NON_NEGATIVE_COLUMNS if t == table]
    if from_raw:
        checks.append(("type_bounds", "*",
                       F.count_if(reduce(lambda a, b: a | b, [b for _, b in type_bound_flags(table)]))))
    row = df.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(checks)])
    pairs = ", ".join(f"'{name}', '{col}', c{i}" for i, (name, col, _) in enumerate(checks))
    return row.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, column_name, violations)",
                          f"'{table}' AS table_name")


def validate_silver(silver: dict[str, DataFrame], known_raw: dict[str, DataFrame]) -> DataFrame:
    """Every Silver constraint as (check_name, table_name, column_name, violations).

    Per-column checks read each table once (``column_checks``); key checks
    are one aggregation or anti join each over the key columns.
    """
    per_column = [column_checks(t, known_raw[t], True) if t in known_raw else column_checks(t, silver[t], False)
                  for t in SILVER_COLUMNS]
    pk = check_primary_key(silver["silver_viagem"]).agg(
        F.lit("primary_key").alias("check_name"), F.lit("id_viagem").alias("column_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"), F.lit("silver_viagem").alias("table_name"))
    uq = check_unique_leg_sequence(silver["silver_trecho"]).agg(
        F.lit("unique").alias("check_name"), F.lit("id_viagem,sequencia_trecho").alias("column_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"), F.lit("silver_trecho").alias("table_name"))
    fks = [foreign_key_violations(silver[t], silver["silver_viagem"]).agg(
        F.lit("foreign_key").alias("check_name"), F.lit("id_viagem").alias("column_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"), F.lit(t).alias("table_name"))
        for t in ("silver_pagamento", "silver_passagem", "silver_trecho")]
    return union_all([*per_column, pk, uq, *fks]).select(
        "check_name", "table_name", "column_name", F.col("violations").cast("bigint"))


# ---------------------------------------------------------------- reconciliation

def orphan_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Per child table and trimmed orphan trip id: how many raw rows point at no trip."""
    ids = raw["raw_viagem"].select(trim_spaces("id_viagem").alias("__trip"))
    frames = []
    for t in ("raw_pagamento", "raw_passagem", "raw_trecho"):
        child = raw[t].select(trim_spaces("id_viagem").alias("id_viagem"))
        orphans = child.join(ids, child["id_viagem"] == ids["__trip"], "left_anti")
        frames.append(orphans.groupBy("id_viagem").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "id_viagem", "rows"))
    return union_all(frames)


def reconcile_counts(raw: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Raw against Silver row counts per entity; a discard is flagged, not an error."""
    frames = []
    for r, s in SILVER_OF_RAW.items():
        rc = raw[r].agg(F.count(F.lit(1)).alias("raw_rows"))
        sc = silver[s].agg(F.count(F.lit(1)).alias("silver_rows"))
        frames.append(rc.crossJoin(sc).select(F.lit(r).alias("raw_table"), F.lit(s).alias("silver_table"),
                                              "raw_rows", "silver_rows"))
    return union_all(frames).withColumn("has_discards", F.col("silver_rows") < F.col("raw_rows"))


def quality_profile(tickets: DataFrame, legs: DataFrame, invalid_mode: str = "Inválido") -> DataFrame:
    """Tickets without an issue date and legs with the invalid transport mode, with percentages."""
    t = tickets.agg(F.lit("blank_data_emissao").alias("measure"),
                    F.count_if(F.col("data_emissao").isNull()).alias("rows"), F.count(F.lit(1)).alias("n"))
    lg = legs.agg(F.lit("invalid_transport_mode").alias("measure"),
                  _count_if(group_key(F.col("meio_transporte")) == group_key(F.lit(invalid_mode)))
                  .alias("rows"), F.count(F.lit(1)).alias("n"))
    return t.unionByName(lg).select("measure", "rows", share_pct(F.col("rows"), F.col("n")).alias("pct"))


# Columns whose missing values the quality gate measures, and the least value of those with a range.
EXPECTED_COLUMNS = [("silver_viagem", "nome_orgao_superior"), ("silver_viagem", "duracao_dias"),
                    ("silver_pagamento", "tipo_pagamento"), ("silver_pagamento", "valor"),
                    ("silver_trecho", "meio_transporte"), ("silver_trecho", "destino_cidade"), ("silver_trecho", "destino_uf")]
LEAST_VALUES = [("silver_viagem", "valor_total", 0), ("silver_viagem", "duracao_dias", 1)]


def quality_gate(raw: dict[str, DataFrame], silver: dict[str, DataFrame], max_discarded: float = 1.0,
                 max_missing: float = 5.0, max_out_of_range: float = 1.0) -> DataFrame:
    """Discarded rows, missing values and values out of range, each as a percentage against its limit.

    Percentages are 0 where there are no rows. Each Silver table is read once.
    """
    frames = []
    for raw_table, table in SILVER_OF_RAW.items():
        tests = [("ausentes", c, max_missing, F.count_if(F.col(c).isNull() | (F.col(c).cast("string") == "")))
                 for t, c in EXPECTED_COLUMNS if t == table]
        tests += [("faixa", c, max_out_of_range, _count_if(F.col(c) < least)) for t, c, least in LEAST_VALUES if t == table]
        counted = silver[table].agg(F.count(F.lit(1)).alias("rows"), *[t[3].alias(f"c{i}") for i, t in enumerate(tests)])
        all_rows = raw[raw_table].agg(F.count(F.lit(1)).alias("raw_rows"))
        results = [("descartes", "*", max_discarded, F.col("raw_rows") - F.col("rows"), F.col("raw_rows"))]
        results += [(name, c, limit, F.col(f"c{i}"), F.col("rows")) for i, (name, c, limit, _) in enumerate(tests)]
        rows = [F.struct(F.lit(name).alias("teste"), F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.coalesce(F.try_divide(part * F.lit(100.0), whole), F.lit(0.0)).alias("valor_pct"),
                         F.lit(float(limit)).alias("limite_pct")) for name, c, limit, part, whole in results]
        frames.append(counted.crossJoin(all_rows).select(F.inline(F.array(*rows))))
    return union_all(frames).withColumn("aprovado", F.col("valor_pct") <= F.col("limite_pct"))
