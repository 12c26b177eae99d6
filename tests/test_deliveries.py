"""Monthly deliveries against a row-by-row replay in plain Python."""

from __future__ import annotations

import csv
import io
import os
import unicodedata
import zipfile
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from fixtures import make_archive
from trilha.plans import queries
from trilha.schemas import MEMBER_TABLES, RAW_COLUMNS

CHILDREN = ["raw_pagamento", "raw_passagem", "raw_trecho"]


def parsed_deliveries(folder):
    """(delivery_id, month, {raw table: records as dicts}) in ascending order of the id."""
    out = []
    for row in pq.read_table(os.path.join(folder, "raw_deliveries.parquet")).to_pylist():
        tables = {}
        with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
            for name in archive.namelist():
                table = MEMBER_TABLES[name.split("_", 1)[1]]
                text = io.StringIO(archive.read(name).decode("latin-1"), newline="")
                records = list(csv.reader(text, delimiter=";"))[1:]
                tables[table] = [dict(zip(RAW_COLUMNS[table], r, strict=True)) for r in records]
        out.append((row["delivery_id"], row["reference_month"], tables))
    return sorted(out, key=lambda d: d[0])


def replay(folder):
    """Apply the deliveries one after the other: (report rows, current trips, current children)."""
    report, trips, children = [], {}, {t: [] for t in CHILDREN}
    for number, month, tables in parsed_deliveries(folder):
        arriving = {r["id_viagem"].strip(" "): r for r in tables["raw_viagem"]}
        replaced = len(arriving.keys() & trips.keys())
        for table in CHILDREN:
            children[table] = [r for r in children[table] if r["id_viagem"].strip(" ") not in arriving]
        trips.update(arriving)
        kept = 0
        for table in CHILDREN:
            known = [r for r in tables[table] if r["id_viagem"].strip(" ") in trips]
            children[table] += known
            kept += len(known)
        report.append((number, month, len(arriving) - replaced, replaced, kept, sum(len(tables[t]) for t in CHILDREN) - kept))
    return report, trips, children


def check_state(layers, trips, children):
    assert sorted(r.id_viagem for r in layers.table("silver_viagem").collect()) == sorted(trips)
    agencies = {r.id_viagem: r.nome_orgao_superior for r in layers.table("silver_viagem").collect()}
    assert agencies == {k: r["nome_orgao_superior"].strip(" ") for k, r in trips.items()}
    for table, key in zip(CHILDREN, ["id_pagamento", "id_passagem", "id_trecho"], strict=True):
        rows = layers.table(table.replace("raw", "silver")).collect()
        assert Counter(r.id_viagem for r in rows) == Counter(r["id_viagem"].strip(" ") for r in children[table])
        assert len({r[key] for r in rows}) == len(rows)


def test_live_spend_follows_corrections(spark, sf001):
    _, trips, children = replay(sf001)
    paid = [r for r in children["raw_pagamento"] if r["valor"].strip(" ")]
    rows = queries.live_agency_spend(spark, sf001).collect()
    assert sum(r.qtd_pagamentos for r in rows) == len(children["raw_pagamento"])
    assert sum(r.qtd_viagens for r in rows) == len({r["id_viagem"].strip(" ") for r in children["raw_pagamento"]})
    assert sum(r.total_pago or 0 for r in rows) == sum(Decimal(r["valor"].strip(" ").replace(".", "").replace(",", ".")) for r in paid)
    assert {r.orgao for r in rows} <= {t["nome_orgao_superior"].strip(" ") for t in trips.values()}


def delivery(spark, *trips: tuple[int, str, str]):
    """Deliveries (id, trip, amount) of one made-up trip each, without children."""
    rows = []
    for number, trip, amount in trips:
        fields = [""] * len(RAW_COLUMNS["raw_viagem"])
        fields[0], fields[RAW_COLUMNS["raw_viagem"].index("valor_diarias")] = trip, amount
        members = {f"2031_{name}": ";".join(RAW_COLUMNS[table]) + "\r\n" for name, table in MEMBER_TABLES.items()}
        members["2031_Viagem.csv"] += ";".join(fields) + "\r\n"
        rows.append((number, "2031-01", make_archive(members)))
    return spark.createDataFrame(rows, "delivery_id bigint, reference_month string, content binary")


def test_restated_totals_equal_the_state_before_and_after_each_delivery(spark, sf0001):
    trips, payments, before, expected, spellings = {}, [], {}, set(), {}
    for number, _, tables in parsed_deliveries(sf0001):
        arriving = {r["id_viagem"].strip(" "): group_key_of(r["nome_orgao_superior"], spellings) for r in tables["raw_viagem"]}
        payments = [p for p in payments if p[0] not in arriving]
        trips.update(arriving)
        payments += [(t, amount(r["valor"])) for r in tables["raw_pagamento"] if (t := r["id_viagem"].strip(" ")) in trips]
        after = {}
        for trip, value in payments:
            count, paid = after.get(trips[trip], (0, Decimal(0)))
            after[trips[trip]] = count + 1, paid + value
        for key in before.keys() | after.keys():
            old, new = before.get(key, (0, Decimal(0))), after.get(key, (0, Decimal(0)))
            if old != new:
                expected.add((number, key, old[0], new[0], old[1], new[1]))
        before = after
    got = {tuple(r) for r in queries.restated_totals(spark, sf0001).collect()}
    assert got == {(number, min(spellings[key]), *rest) for number, key, *rest in expected}


def group_key_of(name, spellings):
    """The name without case and accents; its spelling is noted."""
    name = name.strip(" ")
    key = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    spellings.setdefault(key, set()).add(name)
    return key


def amount(text):
    return Decimal(text.strip(" ").replace(".", "").replace(",", ".") or 0)
