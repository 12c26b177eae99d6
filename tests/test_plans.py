"""Properties of the physical plans and of row accounting."""

from __future__ import annotations

import pytest

from trilha.plans import queries

READ_ONLY = [
    "q1_top_agencies_by_cost", "q2_costliest_destinations", "q3_longest_trips", "q4_payment_types",
    "q5_transport_modes", "q6_destination_states", "gold_agency_spend", "validate_silver",
    "trip_destination_pairs", "distinct_trips_by_mode", "approx_cost_quantiles",
    "approx_distinct_trips_by_state", "share_of_total", "legs_by_destination_label", "spend_by_payer",
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation_outside_archive_parsing(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_archive_parsing_is_the_python_step(spark, sf001):
    plan = queries.scan_csv_raw(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = queries.q1_top_agencies_by_cost(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert "motivo" not in read and "cpf_viajante" not in read


def test_silver_rows_plus_orphans_equal_raw_rows(spark, sf001):
    orphans = {}
    for r in queries.list_orphans(spark, sf001).collect():
        orphans[r.table_name] = orphans.get(r.table_name, 0) + r.rows
    for r in queries.reconcile_counts(spark, sf001).collect():
        assert r.raw_rows - r.silver_rows == orphans.get(r.raw_table, 0)


@pytest.mark.parametrize("name, scans", [("q2_costliest_destinations", 2), ("q6_destination_states", 2), ("gold_agency_spend", 2)])
def test_tables_are_scanned_once(spark, sf001, name, scans):
    df = getattr(queries, name)(spark, sf001)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == scans


def test_destination_report_reads_only_destinations_of_legs(spark, sf001):
    plan = queries.q2_costliest_destinations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    (line,) = [line for line in plan.splitlines() if "FileScan" in line and "destino_cidade" in line]
    assert not any(c in line.split("ReadSchema: ")[1] for c in ("destino_data", "origem_data", "numero_diarias"))
