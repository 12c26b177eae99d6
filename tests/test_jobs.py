"""Publishing jobs: all-or-nothing Silver, reruns, Gold table against view, streaming restarts, merges."""

from __future__ import annotations

import os
import uuid

import pytest

from fixtures import golden_raw, make_archive, raw_frame
from trilha.plans import jobs
from trilha.schemas import RAW_COLUMNS, export_members
from trilha.sources.catalog import Layers
from trilha.sources.raw import read_archives, read_raw_tables
from trilha.streaming.archive_stream import ingest_archive_stream


@pytest.fixture
def layers(spark):
    return Layers(spark, database=f"t_{uuid.uuid4().hex[:8]}")


def counts(df, key="raw_table"):
    return {r[key]: r["rows"] for r in df.collect()}


def test_load_raw_twice_never_duplicates(spark, layers, sf0001):
    raw = read_raw_tables(spark, sf0001)
    first = counts(jobs.load_raw(layers, raw))
    second = counts(jobs.load_raw(layers, raw))
    assert first == second == {t: df.count() for t, df in raw.items()}


def test_reload_silver_publishes_and_reconciles(spark, layers):
    raw = golden_raw(spark)
    rec = {r.silver_table: (r.raw_rows, r.silver_rows) for r in jobs.reload_silver(layers, raw).collect()}
    assert rec == {"silver_viagem": (5, 5), "silver_pagamento": (5, 4), "silver_passagem": (2, 2),
                   "silver_trecho": (7, 6)}
    ids = layers.table("silver_trecho").select("id_trecho").collect()
    assert len({r.id_trecho for r in ids}) == 6 and all(r.id_trecho > 0 for r in ids)


def test_violation_publishes_nothing(spark, layers):
    jobs.reload_silver(layers, golden_raw(spark))
    before = sorted(tuple(r) for r in layers.table("silver_viagem").collect())
    bad = dict(golden_raw(spark))
    # A repeated trip id and a negative per diem: both must block the refresh.
    bad["raw_viagem"] = raw_frame(spark, "raw_viagem", [
        dict(id_viagem="001", nome_orgao_superior="A", valor_diarias="-1,00"),
        dict(id_viagem=" 001", nome_orgao_superior="B"),
    ])
    with pytest.raises(jobs.ValidationError, match="primary_key.*non_negative|non_negative.*primary_key"):
        jobs.reload_silver(layers, bad)
    assert sorted(tuple(r) for r in layers.table("silver_viagem").collect()) == before


def test_unparseable_value_is_a_violation(spark, layers):
    raw = dict(golden_raw(spark))
    raw["raw_viagem"] = raw_frame(spark, "raw_viagem", [
        dict(id_viagem="001", nome_orgao_superior="A", data_inicio="31/02/2025", valor_diarias="12x"),
    ])
    report = {(r.check_name, r.table_name): r.violations for r in jobs.validation_report(raw).collect()}
    assert report[("type_bounds", "silver_viagem")] == 1
    with pytest.raises(jobs.ValidationError):
        jobs.reload_silver(layers, raw)


def test_gold_table_equals_view_until_silver_changes(spark, layers):
    raw = golden_raw(spark)
    jobs.reload_silver(layers, raw)
    silver = jobs.stored_silver(layers)
    table = sorted(tuple(r) for r in jobs.gold_table(layers, silver["silver_viagem"],
                                                      silver["silver_pagamento"]).collect())
    view = sorted(tuple(r) for r in jobs.gold_view(layers).collect())
    assert table == view
    changed = dict(raw)
    changed["raw_pagamento"] = raw_frame(spark, "raw_pagamento", [
        dict(id_viagem="003", tipo_pagamento="DIÁRIAS", valor="1,00")])
    jobs.reload_silver(layers, changed)
    assert sorted(tuple(r) for r in layers.table("gold_orgao_gastos").collect()) == table
    assert [r.orgao for r in layers.table("vw_gold_orgao_gastos").collect()] == ["Previdência"]


def test_run_all_layers_rerun_gives_same_counts(spark, layers, sf0001):
    archives = read_archives(spark, sf0001)
    first = counts(jobs.run_all_layers(layers, archives), "table_name")
    second = counts(jobs.run_all_layers(layers, archives), "table_name")
    assert first == second
    assert first["silver_viagem"] == first["raw_viagem"]


def test_incremental_merge_is_idempotent(spark, layers, sf0001):
    jobs.reload_silver(layers, read_raw_tables(spark, sf0001))
    archives = read_archives(spark, sf0001)
    once = {r.table_name: (r.rows_before, r.rows_after) for r in
            jobs.incremental_silver_merge(layers, archives).collect()}
    twice = {r.table_name: (r.rows_before, r.rows_after) for r in
             jobs.incremental_silver_merge(layers, archives).collect()}
    archive_trips = read_raw_tables(spark, sf0001)["raw_viagem"].count()
    new_trips = jobs.raw_from_archives(archives)["raw_viagem"].count()
    assert once["silver_viagem"] == (archive_trips, archive_trips + new_trips)
    from trilha.plans.silver import known_children

    new_raw = jobs.raw_from_archives(archives)
    all_trips = read_raw_tables(spark, sf0001)["raw_viagem"].unionByName(new_raw["raw_viagem"])
    for raw_table, silver_table in (("raw_pagamento", "silver_pagamento"), ("raw_passagem", "silver_passagem"),
                                    ("raw_trecho", "silver_trecho")):
        before_rows = once[silver_table][0]
        assert once[silver_table][1] == before_rows + known_children(new_raw[raw_table], all_trips).count()
    assert all(after >= before for before, after in once.values())
    assert all(before == after for before, after in twice.values())
    assert {t: a for t, (_, a) in once.items()} == {t: a for t, (_, a) in twice.items()}
    ids = layers.table("silver_pagamento").select("id_pagamento")
    assert ids.distinct().count() == ids.count()


def test_stream_restart_neither_loses_nor_repeats(spark, layers, sf0001):
    batch = counts(jobs.ingest_archives(Layers(spark, layers.database + "_b"), read_archives(spark, sf0001)))
    first = counts(ingest_archive_stream(layers, sf0001))
    again = counts(ingest_archive_stream(layers, sf0001))
    assert first == again == batch
    # A new session knows no tables; the restart finds the stored ones without reading archives again.
    for table in first:
        assert layers.table(table).columns == RAW_COLUMNS[table]
        spark.sql(f"DROP VIEW {layers.name(table)}")
        spark.sql(f"DROP TABLE {layers.name(table)}_por_arquivo")
    assert counts(ingest_archive_stream(layers, sf0001)) == batch


def test_monthly_spend_is_partitioned_by_month(spark, layers):
    trips = jobs.build_silver(golden_raw(spark))["silver_viagem"]
    out = jobs.monthly_spend(layers, trips)
    assert {r.mes for r in out.collect()} == {"2025-03", "2025-02", "2025-01"}
    path = layers.location("gold_gasto_mensal")
    folders = os.listdir(path.removeprefix("file:"))
    assert "mes=2025-03" in folders


def test_create_layers_empties_all_eight_tables(spark, layers):
    jobs.reload_silver(layers, golden_raw(spark))
    filled = {"silver_viagem": 5, "silver_pagamento": 4, "silver_passagem": 2, "silver_trecho": 6}
    for before in (filled, {}):
        got = {r.table_name: r for r in jobs.create_layers(layers).collect()}
        assert {t: len(r.colunas.split(", ")) for t, r in got.items()} == {
            "raw_viagem": 22, "raw_pagamento": 10, "raw_passagem": 19, "raw_trecho": 14,
            "silver_viagem": 18, "silver_pagamento": 7, "silver_passagem": 12, "silver_trecho": 11}
        assert {t: r.rows_before for t, r in got.items() if r.rows_before} == before
        assert all(r.rows_after == 0 for r in got.values())
    assert got["silver_pagamento"].colunas.endswith("tipo_pagamento string, valor decimal(10,2)")
    assert dict(layers.table("silver_viagem").dtypes)["valor_total"] == "decimal(12,2)"


def test_stored_silver_is_bucketed_by_trip(spark, layers):
    raw = golden_raw(spark)
    for _ in range(3):
        jobs.reload_silver(layers, raw)
    details = {r.col_name: r.data_type for r in spark.sql(
        f"DESCRIBE TABLE EXTENDED {layers.name('silver_pagamento')}").collect()}
    assert details["Num Buckets"] == str(layers.silver_buckets())
    assert "id_viagem" in details["Bucket Columns"]
    per_trip = layers.table("silver_pagamento").groupBy("id_viagem").count()
    plan = per_trip._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert layers.table("silver_trecho").count() == 6


def test_type_bounds_judge_text_by_width_and_typed_values_by_parsing(spark):
    from trilha.operators.quality import check_type_bounds

    # Made-up trips: a 21-character id, a long but valid amount, a 9-integer-digit amount, a bad date.
    trips = raw_frame(spark, "raw_viagem", [
        dict(id_viagem="1" * 21, nome_orgao_superior="A"),
        dict(id_viagem="002", nome_orgao_superior="A", valor_diarias="0000000000000000000000000001,00"),
        dict(id_viagem="003", nome_orgao_superior="A", valor_passagens="123.456.789,00"),
        dict(id_viagem="004", nome_orgao_superior="A", data_fim="31/02/2025"),
    ])
    got = {r.column_name: r.violations for r in check_type_bounds({"silver_viagem": trips}).collect()}
    assert got == {"id_viagem": 1, "valor_passagens": 1, "data_fim": 1}


def test_odd_rows_are_refused_for_repeated_leg_sequences(spark, layers, odd):
    raw = read_raw_tables(spark, odd)
    with pytest.raises(jobs.ValidationError, match="unique silver_trecho"):
        jobs.reload_silver(layers, raw)
    assert not layers.exists("silver_viagem")


def test_stream_into_another_lake_starts_over(spark, layers, sf0001, tmp_path):
    first = counts(ingest_archive_stream(layers, sf0001))
    elsewhere = Layers(spark, database=layers.database + "_x", root=str(tmp_path / "lake"))
    assert counts(ingest_archive_stream(elsewhere, sf0001)) == first


def test_streams_read_tables_stored_as_folders(spark, layers, sf0001, tmp_path):
    batch = counts(ingest_archive_stream(layers, sf0001))
    archives = read_archives(spark, sf0001)
    twice = archives.unionByName(archives.withColumn("file_id", archives.file_id + 1))
    twice.repartition(2, "file_id").write.parquet(str(tmp_path / "raw_files.parquet"))
    elsewhere = Layers(spark, database=layers.database + "_f")
    assert counts(ingest_archive_stream(elsewhere, str(tmp_path))) == {table: 2 * rows for table, rows in batch.items()}


def test_results_survive_later_refreshes(spark, layers, sf0001):
    archives = read_archives(spark, sf0001)
    sizes = jobs.run_all_layers(layers, archives)
    leading = jobs.analyse_layers(layers)
    jobs.run_all_layers(layers, archives)
    jobs.run_all_layers(Layers(spark, layers.database), archives)
    parsed = {t: rows.count() for t, rows in jobs.raw_from_archives(archives).items()}
    assert {r.table_name: r.rows for r in sizes.collect() if r.table_name in parsed} == parsed
    # No destination of this small archive has the 30 trips that the second question asks for.
    assert [r.question for r in leading.collect()] == ["q1", "q3", "q4", "q5", "q6", "q7"]


def test_merge_refuses_values_that_are_too_wide(spark, layers):
    jobs.reload_silver(layers, golden_raw(spark))
    before = layers.location("silver_viagem")
    # A made-up archive of another year whose only trip has an agency name of 300 characters.
    trip = ["99"] + [""] * 21
    trip[RAW_COLUMNS["raw_viagem"].index("nome_orgao_superior")] = "A" * 300
    members = {m: ";".join(RAW_COLUMNS[t]) + "\r\n" + (";".join(trip) + "\r\n" if t == "raw_viagem" else "")
               for m, t in export_members(2026).items()}
    archives = spark.createDataFrame([(1, "a.zip", make_archive(members))], "file_id long, file_name string, content binary")
    with pytest.raises(jobs.ValidationError, match="nome_orgao_superior"):
        jobs.incremental_silver_merge(layers, archives, year=2026)
    assert layers.location("silver_viagem") == before
