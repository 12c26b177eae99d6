"""Zip files in a folder against the same archives read from a table."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fixtures import make_archive
from trilha.plans import jobs
from trilha.schemas import MEMBER_TABLES, RAW_COLUMNS, export_members
from trilha.sources.archive_folder import read_folder
from trilha.sources.catalog import Layers
from trilha.sources.raw import read_archives
from trilha.streaming.archive_folder import ingest_zip_folder, stream_zip_folder


@pytest.fixture
def folder(sf0001, tmp_path):
    target = tmp_path / "exports"
    target.mkdir()
    for row in pq.read_table(os.path.join(sf0001, "raw_files.parquet")).to_pylist():
        (target / f"file_{row['file_id']}.zip").write_bytes(row["content"])
    (target / "notes.txt").write_text("not an archive")
    return target


def small_archive(year: int, trips: int, fields: int = 22) -> bytes:
    """A made-up archive with trips only."""
    members = {f"{year}_{name}": ";".join(RAW_COLUMNS[table]) + "\r\n" for name, table in MEMBER_TABLES.items()}
    members[f"{year}_Viagem.csv"] += (";".join("x" * fields) + "\r\n") * trips
    return make_archive(members)


def rows(layers):
    return {t: Counter(tuple(r) for r in layers.table(t).collect()) for t in RAW_COLUMNS}


def test_batch_and_stream_give_the_records_of_the_archives(spark, folder, sf0001, tmp_path):
    expected = {t: Counter(tuple(r) for r in df.collect()) for t, df in jobs.raw_from_archives(read_archives(spark, sf0001)).items()}
    batch, stream = Layers(spark, "pasta_a", str(tmp_path / "a")), Layers(spark, "pasta_b", str(tmp_path / "b"))
    for _ in range(2):
        report = {(r.arquivo, r.raw_table): r.rows for r in ingest_zip_folder(batch, str(folder)).collect()}
    assert rows(batch) == expected
    assert {t: sum(n for (_, table), n in report.items() if table == t) for t in RAW_COLUMNS} == {t: c.total() for t, c in expected.items()}
    assert {(r.arquivo, r.raw_table): r.rows for r in stream_zip_folder(stream, str(folder)).collect()} == report
    assert rows(stream) == expected

    (folder / "a_late_one.zip").write_bytes(small_archive(2031, 3))
    os.utime(folder / "a_late_one.zip", (0, 0))
    for _ in range(2):
        late = {r.raw_table: r.rows for r in stream_zip_folder(stream, str(folder)).collect() if r.arquivo == "a_late_one.zip"}
        assert late == {"raw_viagem": 3, "raw_pagamento": 0, "raw_passagem": 0, "raw_trecho": 0}
    assert layers_total(stream) == sum(c.total() for c in expected.values()) + 3


def layers_total(layers):
    return sum(layers.table(t).count() for t in RAW_COLUMNS)


def test_every_member_is_a_partition(spark, folder):
    (folder / "second.zip").write_bytes(small_archive(2025, 1))
    for member in export_members():
        assert read_folder(spark, str(folder), member).rdd.getNumPartitions() == len(list(folder.glob("*.zip")))


@pytest.mark.parametrize("content, message", [(small_archive(2025, 1, fields=21), "21 fields, expected 22"), (make_archive({"a.csv": ""}), "no member"),
                                              (b"no zip", "cannot be opened")])
def test_broken_archives_leave_the_tables(spark, tmp_path, content, message):
    folder = tmp_path / "broken"
    folder.mkdir()
    (folder / "a.zip").write_bytes(small_archive(2025, 2))
    layers = Layers(spark, "pasta_c", str(tmp_path / "c"))
    ingest_zip_folder(layers, str(folder))
    (folder / "b.zip").write_bytes(content)
    with pytest.raises(Exception, match=message):
        ingest_zip_folder(layers, str(folder))
    assert layers.table("raw_viagem").count() == 2
