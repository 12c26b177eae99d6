"""Archive extraction against a brute-force reading with the standard library."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from fixtures import make_archive
from trilha.plans import jobs
from trilha.schemas import ARCHIVE_MEMBERS, RAW_COLUMNS


def archives_of(folder):
    return pq.read_table(os.path.join(folder, "raw_files.parquet")).to_pylist()


def brute_force_records(folder, member):
    out = []
    for a in archives_of(folder):
        with zipfile.ZipFile(io.BytesIO(a["content"])) as zf:
            text = zf.read(member).decode("latin-1")
        records = list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))
        out += [tuple(r) for r in records[1:]]
    return out


@pytest.mark.parametrize("member", list(ARCHIVE_MEMBERS))
def test_member_rows_equal_brute_force(spark, sf001, member):
    archives = spark.read.parquet(os.path.join(sf001, "raw_files.parquet"))
    got = [tuple(r) for r in jobs.checked_member_table(archives, member).collect()]
    assert sorted(got) == sorted(brute_force_records(sf001, member))


def test_quoted_fields_keep_crlf_quotes_and_separators(spark):
    # Made-up archive: one trip whose reason holds ';', a doubled quote and a CR LF.
    header = ";".join(c.upper() for c in RAW_COLUMNS["raw_viagem"])
    fields = ["NA"] * 22
    fields[0] = " 007"
    fields[17] = '"a;b ""c""\r\nd"'
    fields[18] = ""
    body = header + "\r\n" + ";".join(fields) + "\r\n"
    content = make_archive({m: (body if m == "2025_Viagem.csv" else "H\r\n") for m in ARCHIVE_MEMBERS})
    archives = spark.createDataFrame([(1, "x.zip", content)], "file_id bigint, file_name string, content binary")
    row = jobs.checked_member_table(archives, "2025_Viagem.csv").first()
    assert row.id_viagem == " 007"
    assert row.motivo == 'a;b "c"\r\nd'
    assert row.valor_diarias == ""
    assert row.cargo == "NA"


@pytest.mark.parametrize("chunk_bytes", [64, 1000, 50_000])
def test_small_chunks_give_the_same_records(spark, sf001, chunk_bytes):
    archives = spark.read.parquet(os.path.join(sf001, "raw_files.parquet"))
    got = [tuple(r) for r in jobs.checked_member_table(archives, "2025_Viagem.csv", chunk_bytes=chunk_bytes).collect()]
    assert sorted(got) == sorted(brute_force_records(sf001, "2025_Viagem.csv"))


def test_quoted_newlines_across_chunk_edges(spark):
    # Made-up archive: every record carries a quoted CR LF, so most cut candidates fall inside quotes.
    header = ";".join(RAW_COLUMNS["raw_viagem"])
    rows = []
    for i in range(30):
        fields = [f"{i:03d}"] + [""] * 21
        fields[17] = f'"linha\r\n{i};""q""\r\nfim"'
        rows.append(";".join(fields))
    body = header + "\r\n" + "\r\n".join(rows) + "\r\n"
    content = make_archive({m: (body if m == "2025_Viagem.csv" else "H\r\n") for m in ARCHIVE_MEMBERS})
    archives = spark.createDataFrame([(1, "x.zip", content)], "file_id bigint, file_name string, content binary")
    for chunk_bytes in (16, 70, 333):
        got = {r.id_viagem: r.motivo for r in
               jobs.checked_member_table(archives, "2025_Viagem.csv", chunk_bytes=chunk_bytes).collect()}
        assert got == {f"{i:03d}": f'linha\r\n{i};"q"\r\nfim' for i in range(30)}


def test_stray_quotes_and_long_fields_do_not_depend_on_chunks(spark):
    # Made-up members: a quote inside an unquoted field, quoted line breaks, text after a closing quote, blank lines.
    width = len(RAW_COLUMNS["raw_viagem"])
    rest = ";" * (width - 2)
    body = "H" + ";" * (width - 1) + "\r\n" + (
        f'1;tela 5" nova{rest}\r\n2;"a\r\nb;""c"""{rest}\r\n\r\n3;"x"y"z{rest}\n4;{"w" * 200_000}{rest}\r\n') * 3
    archives = spark.createDataFrame([(1, make_archive({"2025_Viagem.csv": body}))], "file_id long, content binary")
    want = sorted([("1", 'tela 5" nova'), ("2", 'a\r\nb;"c"'), ("3", 'xy"z'), ("4", "w" * 200_000)] * 3)
    for chunk_bytes in (64, 5_000, 32 << 20):
        rows = jobs.checked_member_table(archives, "2025_Viagem.csv", chunk_bytes=chunk_bytes)
        assert sorted((r[0], r[1]) for r in rows.collect()) == want
