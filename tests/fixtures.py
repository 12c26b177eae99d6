"""Small hand-made Raw tables for tests. All rows are invented for the tests."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession

from trilha.schemas import RAW_COLUMNS, raw_schema


def raw_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A Raw table from partial rows; unlisted columns are ''."""
    cols = RAW_COLUMNS[table]
    data = [tuple(r.get(c, "") for c in cols) for r in rows]
    return spark.createDataFrame(data, raw_schema(table))


def golden_raw(spark: SparkSession) -> dict[str, DataFrame]:
    """Five trips, five payments, two tickets, seven legs, with one orphan trip id (999)."""
    trips = [
        dict(id_viagem=" 001 ", nome_orgao_superior="Justiça", data_inicio="01/03/2025", data_fim="01/03/2025",
             valor_diarias="1.272,97", valor_passagens="500,00", valor_devolucao="72,97",
             valor_outros_gastos="10,00"),
        dict(id_viagem="002", nome_orgao_superior="Justiça", data_inicio="28/02/2025", data_fim="03/03/2025",
             valor_diarias="300,00"),
        dict(id_viagem="003", nome_orgao_superior="Previdência", data_inicio="01/01/2025", data_fim="19/01/2026",
             valor_diarias="0,00", valor_passagens="0,00", valor_devolucao="0,00", valor_outros_gastos="0,00"),
        dict(id_viagem="004", nome_orgao_superior="", data_inicio="10/03/2025", data_fim="",
             valor_diarias="50,00", valor_devolucao="80,00"),
        dict(id_viagem="005", nome_orgao_superior="Educação", data_inicio="10/03/2025", data_fim="08/03/2025",
             valor_diarias="100,00"),
    ]
    payments = [
        dict(id_viagem="001", tipo_pagamento="DIÁRIAS", valor="1.272,97"),
        dict(id_viagem="001 ", tipo_pagamento="PASSAGEM", valor="500,00"),
        dict(id_viagem="002", tipo_pagamento="DIÁRIAS", valor="300,00"),
        dict(id_viagem="005", tipo_pagamento="DIÁRIAS", valor=""),
        dict(id_viagem="999", tipo_pagamento="DIÁRIAS", valor="-10,00"),
    ]
    tickets = [
        dict(id_viagem="001", valor_passagem="500,00", taxa_servico="0,00", data_emissao="20/02/2025"),
        dict(id_viagem="002", valor_passagem="0,00", taxa_servico="", data_emissao=""),
    ]
    legs = [
        dict(id_viagem="001", sequencia_trecho="1", destino_cidade="Santos", destino_uf="São Paulo",
             meio_transporte="Aéreo"),
        dict(id_viagem="001", sequencia_trecho="2", destino_cidade="Brasília", destino_uf="Distrito Federal",
             meio_transporte="Aéreo"),
        dict(id_viagem="001", sequencia_trecho="3", destino_cidade="Santos", destino_uf="São Paulo",
             meio_transporte="Veículo Oficial"),
        dict(id_viagem="002", sequencia_trecho="1", destino_cidade="Santos", destino_uf="São Paulo",
             meio_transporte="Inválido"),
        dict(id_viagem="002", sequencia_trecho="2", destino_cidade="", destino_uf="", meio_transporte=""),
        dict(id_viagem="003", sequencia_trecho="1", destino_cidade="Brasília", destino_uf="Distrito Federal",
             meio_transporte="Aéreo"),
        dict(id_viagem="999", sequencia_trecho="1", destino_cidade="Santos", destino_uf="São Paulo",
             meio_transporte="Aéreo"),
    ]
    return {
        "raw_viagem": raw_frame(spark, "raw_viagem", trips),
        "raw_pagamento": raw_frame(spark, "raw_pagamento", payments),
        "raw_passagem": raw_frame(spark, "raw_passagem", tickets),
        "raw_trecho": raw_frame(spark, "raw_trecho", legs),
    }


def make_archive(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("latin-1"))
    return buf.getvalue()
