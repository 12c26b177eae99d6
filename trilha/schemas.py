"""Table layouts of the three layers and the archive manifest.

Raw tables keep every field of the exports as text, in export column order.
Silver tables keep a typed subset; the column lists below drive both the
cleaning jobs and the validation checks, so a column added here is cleaned,
bounded and checked in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw layer: every column is text, in the positional order of the CSV exports.
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_viagem": [
        "id_viagem", "num_proposta", "situacao", "viagem_urgente",
        "justificativa_urgencia", "cod_orgao_superior", "nome_orgao_superior",
        "cod_orgao_solicitante", "nome_orgao_solicitante", "cpf_viajante",
        "nome_viajante", "cargo", "funcao", "descricao_funcao", "data_inicio",
        "data_fim", "destinos", "motivo", "valor_diarias", "valor_passagens",
        "valor_devolucao", "valor_outros_gastos",
    ],
    "raw_pagamento": [
        "id_viagem", "num_proposta", "cod_orgao_superior", "nome_orgao_superior",
        "cod_orgao_pagador", "nome_orgao_pagador", "cod_ug_pagadora",
        "nome_ug_pagadora", "tipo_pagamento", "valor",
    ],
    "raw_passagem": [
        "id_viagem", "num_proposta", "meio_transporte", "pais_origem_ida",
        "uf_origem_ida", "cidade_origem_ida", "pais_destino_ida", "uf_destino_ida",
        "cidade_destino_ida", "pais_origem_volta", "uf_origem_volta",
        "cidade_origem_volta", "pais_destino_volta", "uf_destino_volta",
        "cidade_destino_volta", "valor_passagem", "taxa_servico", "data_emissao",
        "hora_emissao",
    ],
    "raw_trecho": [
        "id_viagem", "num_proposta", "sequencia_trecho", "origem_data",
        "origem_pais", "origem_uf", "origem_cidade", "destino_data", "destino_pais",
        "destino_uf", "destino_cidade", "meio_transporte", "numero_diarias", "missao",
    ],
}

RAW_TABLES = list(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a Raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


# The Raw table that each member of an export archive loads, by the member's name without its year.
MEMBER_TABLES: dict[str, str] = {
    "Viagem.csv": "raw_viagem",
    "Pagamento.csv": "raw_pagamento",
    "Passagem.csv": "raw_passagem",
    "Trecho.csv": "raw_trecho",
}


ANY_YEAR = "[0-9]" * 4


def export_members(year: int | str = 2025) -> dict[str, str]:
    """Members of an export archive of ``year`` and the Raw table each one loads.

    With ``ANY_YEAR`` the names are patterns that fit the members of every year.
    """
    return {f"{year}_{name}": table for name, table in MEMBER_TABLES.items()}


ARCHIVE_MEMBERS = export_members()

SILVER_OF_RAW: dict[str, str] = {
    "raw_viagem": "silver_viagem",
    "raw_pagamento": "silver_pagamento",
    "raw_passagem": "silver_passagem",
    "raw_trecho": "silver_trecho",
}

# Kinds of Silver columns: how a raw text value becomes a typed Silver value.
REQUIRED = "required"   # trimmed, a blank stays ''
TEXT = "text"           # trimmed, a blank becomes NULL
DATE = "date"           # trimmed, blank NULL, day/month/four-digit year
AMOUNT = "amount"       # trimmed, blank NULL, Brazilian decimal, decimal(10,2)
UNSIGNED = "unsigned"   # trimmed, blank NULL, non-negative int

# Silver columns per table, in Silver order: (column, kind, declared width of the raw text).
# Widths are the character limits of the published layer.
SILVER_COLUMNS: dict[str, list[tuple[str, str, int]]] = {
    "silver_viagem": [
        ("id_viagem", REQUIRED, 20),
        ("num_proposta", TEXT, 20),
        ("situacao", TEXT, 50),
        ("viagem_urgente", TEXT, 5),
        ("cod_orgao_superior", TEXT, 20),
        ("nome_orgao_superior", REQUIRED, 255),
        ("nome_viajante", TEXT, 255),
        ("cargo", TEXT, 255),
        ("data_inicio", DATE, 10),
        ("data_fim", DATE, 10),
        ("destinos", TEXT, 4000),
        ("motivo", TEXT, 4000),
        ("valor_diarias", AMOUNT, 30),
        ("valor_passagens", AMOUNT, 30),
        ("valor_devolucao", AMOUNT, 30),
        ("valor_outros_gastos", AMOUNT, 30),
    ],
    "silver_pagamento": [
        ("id_viagem", REQUIRED, 20),
        ("num_proposta", TEXT, 20),
        ("nome_orgao_pagador", TEXT, 255),
        ("nome_ug_pagadora", TEXT, 255),
        ("tipo_pagamento", REQUIRED, 50),
        ("valor", AMOUNT, 30),
    ],
    "silver_passagem": [
        ("id_viagem", REQUIRED, 20),
        ("meio_transporte", TEXT, 50),
        ("pais_origem_ida", TEXT, 60),
        ("uf_origem_ida", TEXT, 40),
        ("cidade_origem_ida", TEXT, 80),
        ("pais_destino_ida", TEXT, 60),
        ("uf_destino_ida", TEXT, 40),
        ("cidade_destino_ida", TEXT, 80),
        ("valor_passagem", AMOUNT, 30),
        ("taxa_servico", AMOUNT, 30),
        ("data_emissao", DATE, 10),
    ],
    "silver_trecho": [
        ("id_viagem", REQUIRED, 20),
        ("sequencia_trecho", UNSIGNED, 10),
        ("origem_data", DATE, 10),
        ("origem_uf", TEXT, 40),
        ("origem_cidade", TEXT, 80),
        ("destino_data", DATE, 10),
        ("destino_uf", TEXT, 40),
        ("destino_cidade", TEXT, 80),
        ("meio_transporte", TEXT, 50),
        ("numero_diarias", AMOUNT, 30),
    ],
}

# Generated row ids of the child tables.
SURROGATE_KEYS: dict[str, str] = {
    "silver_pagamento": "id_pagamento",
    "silver_passagem": "id_passagem",
    "silver_trecho": "id_trecho",
}

# Constraint lists, checked by the validation jobs before Silver is published.
NOT_NULL_COLUMNS: list[tuple[str, str]] = [
    ("silver_viagem", "id_viagem"),
    ("silver_viagem", "nome_orgao_superior"),
    ("silver_pagamento", "id_viagem"),
    ("silver_pagamento", "tipo_pagamento"),
    ("silver_passagem", "id_viagem"),
    ("silver_trecho", "id_viagem"),
]

NON_NEGATIVE_COLUMNS: list[tuple[str, str]] = [
    ("silver_viagem", "valor_diarias"),
    ("silver_passagem", "valor_passagem"),
    ("silver_passagem", "taxa_servico"),
    ("silver_pagamento", "valor"),
    ("silver_trecho", "numero_diarias"),
]

AMOUNT_TYPE = T.DecimalType(10, 2)
TOTAL_TYPE = T.DecimalType(12, 2)


def silver_type(kind: str) -> T.DataType:
    return {
        REQUIRED: T.StringType(),
        TEXT: T.StringType(),
        DATE: T.DateType(),
        AMOUNT: AMOUNT_TYPE,
        UNSIGNED: T.IntegerType(),
    }[kind]


def silver_schema(table: str) -> T.StructType:
    """Typed schema of a stored Silver table, generated keys and derived columns included."""
    fields = []
    if table in SURROGATE_KEYS:
        fields.append(T.StructField(SURROGATE_KEYS[table], T.LongType(), True))
    fields += [T.StructField(c, silver_type(k), True) for c, k, _ in SILVER_COLUMNS[table]]
    if table == "silver_viagem":
        fields += [
            T.StructField("valor_total", TOTAL_TYPE, True),
            T.StructField("duracao_dias", T.IntegerType(), True),
        ]
    return T.StructType(fields)


GOLD_TABLE = "gold_orgao_gastos"
GOLD_VIEW = "vw_gold_orgao_gastos"
