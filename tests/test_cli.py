"""The command line runs a named query over a folder."""

from __future__ import annotations

import pytest

from trilha.__main__ import available, main


def test_lists_queries_and_jobs():
    names = available()
    assert "q1_top_agencies_by_cost" in names and "run_all_layers" in names
    assert not any(n.startswith("_") for n in names)


def test_prints_a_query(spark, sf0001, capsys):
    main(["q3_longest_trips", sf0001, "--show", "3"])
    out = capsys.readouterr().out
    assert "duracao_dias" in out and "only showing top 3 rows" in out


def test_rejects_unknown_names(sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_query", sf0001])


def test_writes_a_query_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    main(["q1_top_agencies_by_cost", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["orgao", "qtd_viagens", "custo_total", "custo_medio"]
    assert written.count() == 5
