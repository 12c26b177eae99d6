"""Reference SQL for DuckDB, stating independently what the queries return.

Each constant is a complete DuckDB statement over the Raw tables registered as
views under their own names (``raw_viagem``, ``raw_pagamento``, ...). Silver
is rebuilt here from the raw text with DuckDB's own functions, so a parsing or
grouping mistake in the Spark code cannot hide in both. Grouping ignoring case
and accents is ``strip_accents(lower(x))``; labels are ``min(x)``.

Queries whose answer is approximate, or which read zip archives, have none.
"""

from __future__ import annotations

# Silver tables rebuilt from the raw text: trim spaces, blank to NULL, Brazilian
# amounts, day/month/four-digit-year dates, children of known trips only.
SILVER_PRELUDE = r"""
silver_viagem_base AS (
  SELECT trim(id_viagem, ' ') AS id_viagem,
         nullif(trim(num_proposta, ' '), '') AS num_proposta,
         nullif(trim(situacao, ' '), '') AS situacao,
         nullif(trim(viagem_urgente, ' '), '') AS viagem_urgente,
         nullif(trim(cod_orgao_superior, ' '), '') AS cod_orgao_superior,
         trim(nome_orgao_superior, ' ') AS nome_orgao_superior,
         nullif(trim(nome_viajante, ' '), '') AS nome_viajante,
         nullif(trim(cargo, ' '), '') AS cargo,
         CASE WHEN regexp_full_match(trim(data_inicio, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(data_inicio, ' '), '%d/%m/%Y') AS DATE) END AS data_inicio,
         CASE WHEN regexp_full_match(trim(data_fim, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(data_fim, ' '), '%d/%m/%Y') AS DATE) END AS data_fim,
         nullif(trim(destinos, ' '), '') AS destinos,
         nullif(trim(motivo, ' '), '') AS motivo,
         TRY_CAST(replace(replace(nullif(trim(valor_diarias, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS valor_diarias,
         TRY_CAST(replace(replace(nullif(trim(valor_passagens, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS valor_passagens,
         TRY_CAST(replace(replace(nullif(trim(valor_devolucao, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS valor_devolucao,
         TRY_CAST(replace(replace(nullif(trim(valor_outros_gastos, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS valor_outros_gastos
  FROM raw_viagem),
silver_viagem AS (
  SELECT *,
         CAST(coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)
              - coalesce(valor_devolucao, 0) AS DECIMAL(12,2)) AS valor_total,
         CAST(date_diff('day', data_inicio, data_fim) + 1 AS INTEGER) AS duracao_dias
  FROM silver_viagem_base),
trip_ids AS (SELECT DISTINCT id_viagem FROM silver_viagem),
silver_pagamento AS (
  SELECT trim(id_viagem, ' ') AS id_viagem,
         nullif(trim(num_proposta, ' '), '') AS num_proposta,
         nullif(trim(nome_orgao_pagador, ' '), '') AS nome_orgao_pagador,
         nullif(trim(nome_ug_pagadora, ' '), '') AS nome_ug_pagadora,
         trim(tipo_pagamento, ' ') AS tipo_pagamento,
         TRY_CAST(replace(replace(nullif(trim(valor, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS valor
  FROM raw_pagamento WHERE trim(id_viagem, ' ') IN (SELECT id_viagem FROM trip_ids)),
silver_passagem AS (
  SELECT trim(id_viagem, ' ') AS id_viagem,
         nullif(trim(meio_transporte, ' '), '') AS meio_transporte,
         nullif(trim(pais_origem_ida, ' '), '') AS pais_origem_ida,
         nullif(trim(uf_origem_ida, ' '), '') AS uf_origem_ida,
         nullif(trim(cidade_origem_ida, ' '), '') AS cidade_origem_ida,
         nullif(trim(pais_destino_ida, ' '), '') AS pais_destino_ida,
         nullif(trim(uf_destino_ida, ' '), '') AS uf_destino_ida,
         nullif(trim(cidade_destino_ida, ' '), '') AS cidade_destino_ida,
         TRY_CAST(replace(replace(nullif(trim(valor_passagem, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS valor_passagem,
         TRY_CAST(replace(replace(nullif(trim(taxa_servico, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS taxa_servico,
         CASE WHEN regexp_full_match(trim(data_emissao, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(data_emissao, ' '), '%d/%m/%Y') AS DATE) END AS data_emissao
  FROM raw_passagem WHERE trim(id_viagem, ' ') IN (SELECT id_viagem FROM trip_ids)),
silver_trecho AS (
  SELECT trim(id_viagem, ' ') AS id_viagem,
         CASE WHEN regexp_full_match(trim(sequencia_trecho, ' '), '[0-9]+')
              THEN TRY_CAST(trim(sequencia_trecho, ' ') AS INTEGER) END AS sequencia_trecho,
         CASE WHEN regexp_full_match(trim(origem_data, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(origem_data, ' '), '%d/%m/%Y') AS DATE) END AS origem_data,
         nullif(trim(origem_uf, ' '), '') AS origem_uf,
         nullif(trim(origem_cidade, ' '), '') AS origem_cidade,
         CASE WHEN regexp_full_match(trim(destino_data, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(destino_data, ' '), '%d/%m/%Y') AS DATE) END AS destino_data,
         nullif(trim(destino_uf, ' '), '') AS destino_uf,
         nullif(trim(destino_cidade, ' '), '') AS destino_cidade,
         nullif(trim(meio_transporte, ' '), '') AS meio_transporte,
         TRY_CAST(replace(replace(nullif(trim(numero_diarias, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS numero_diarias
  FROM raw_trecho WHERE trim(id_viagem, ' ') IN (SELECT id_viagem FROM trip_ids)),
agency_costs AS (
  SELECT min(nome_orgao_superior) AS orgao, count(*) AS qtd_viagens,
         CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total,
         CAST(sum(valor_total) AS DOUBLE) / count(*) AS custo_medio
  FROM silver_viagem GROUP BY strip_accents(lower(nome_orgao_superior))),
gold AS (
  SELECT min(v.nome_orgao_superior) AS orgao, count(DISTINCT v.id_viagem) AS qtd_viagens,
         count(*) AS qtd_pagamentos, CAST(sum(p.valor) AS DECIMAL(20,2)) AS total_pago,
         CAST(sum(p.valor) AS DOUBLE) / nullif(count(p.valor), 0) AS ticket_medio
  FROM silver_viagem v JOIN silver_pagamento p ON p.id_viagem = v.id_viagem
  GROUP BY strip_accents(lower(v.nome_orgao_superior))),
dest_labels AS (
  SELECT strip_accents(lower(destino_cidade)) AS kc, strip_accents(lower(destino_uf)) AS ku,
         min(destino_cidade) AS cidade, min(destino_uf) AS uf
  FROM silver_trecho WHERE destino_cidade IS NOT NULL AND destino_uf IS NOT NULL GROUP BY 1, 2),
trip_destination_pairs AS (
  SELECT DISTINCT l.cidade AS destino_cidade, l.uf AS destino_uf, v.id_viagem, v.valor_total
  FROM silver_trecho t
  JOIN dest_labels l ON l.kc = strip_accents(lower(t.destino_cidade)) AND l.ku = strip_accents(lower(t.destino_uf))
  JOIN silver_viagem v ON v.id_viagem = t.id_viagem),
destinations AS (
  SELECT destino_cidade || '/' || destino_uf AS destino, count(*) AS qtd_viagens,
         CAST(sum(valor_total) AS DOUBLE) / count(*) AS custo_medio
  FROM trip_destination_pairs GROUP BY destino_cidade, destino_uf),
states AS (
  SELECT min(destino_uf) AS destino_uf, count(*) AS qtd_trechos, count(DISTINCT id_viagem) AS qtd_viagens
  FROM silver_trecho WHERE destino_uf IS NOT NULL GROUP BY strip_accents(lower(destino_uf))),
payment_types AS (
  SELECT min(tipo_pagamento) AS tipo_pagamento, count(*) AS qtd_pagamentos,
         CAST(sum(valor) AS DOUBLE) / nullif(count(valor), 0) AS valor_medio,
         CAST(sum(valor) AS DECIMAL(20,2)) AS valor_total
  FROM silver_pagamento GROUP BY strip_accents(lower(tipo_pagamento))),
modes AS (
  SELECT min(meio_transporte) AS meio_transporte, count(*) AS qtd_trechos
  FROM silver_trecho WHERE meio_transporte IS NOT NULL GROUP BY strip_accents(lower(meio_transporte))),
longest AS (
  SELECT id_viagem, nome_orgao_superior, cargo, data_inicio, data_fim, duracao_dias, valor_total
  FROM silver_viagem ORDER BY duracao_dias DESC NULLS LAST, valor_total DESC, id_viagem LIMIT 10)
"""


def _with(select: str) -> str:
    return "WITH " + SILVER_PRELUDE.strip() + "\n" + select.strip()


TOP_AGENCIES_BY_COST_SQL = _with("""
SELECT orgao, qtd_viagens, custo_total, custo_medio FROM agency_costs
ORDER BY custo_total DESC, orgao LIMIT 5""")

COSTLIEST_DESTINATIONS_SQL = _with("""
SELECT destino, qtd_viagens, custo_medio FROM destinations WHERE qtd_viagens >= 30
ORDER BY custo_medio DESC, destino LIMIT 3""")

LONGEST_TRIPS_SQL = _with("SELECT * FROM longest")

PAYMENT_TYPES_SQL = _with("""
SELECT tipo_pagamento, qtd_pagamentos, valor_medio, valor_total FROM payment_types
ORDER BY valor_medio DESC NULLS LAST, tipo_pagamento""")

TRANSPORT_MODES_SQL = _with("""
SELECT meio_transporte, qtd_trechos,
       round_even(qtd_trechos * 100.0 / sum(qtd_trechos) OVER (), 1)::DOUBLE AS participacao_pct
FROM modes ORDER BY qtd_trechos DESC, meio_transporte""")

DESTINATION_STATES_SQL = _with("""
SELECT destino_uf, qtd_trechos, qtd_viagens FROM states ORDER BY qtd_trechos DESC, destino_uf LIMIT 10""")

TOP_PAYING_AGENCIES_SQL = _with("""
SELECT orgao, qtd_viagens, qtd_pagamentos, total_pago, ticket_medio FROM gold
ORDER BY total_pago DESC NULLS LAST, orgao LIMIT 10""")

GOLD_AGENCY_SPEND_SQL = _with("SELECT orgao, qtd_viagens, qtd_pagamentos, total_pago, ticket_medio FROM gold")

SILVER_TRIPS_SQL = _with("SELECT * FROM silver_viagem")

PROJECT_RENAME_SQL = """
SELECT id_viagem, num_proposta, situacao, viagem_urgente, cod_orgao_superior, nome_orgao_superior,
       nome_viajante, cargo, data_inicio, data_fim, destinos, motivo, valor_diarias, valor_passagens,
       valor_devolucao, valor_outros_gastos
FROM raw_viagem"""

NET_TOTAL_SQL = _with("SELECT id_viagem, valor_total FROM silver_viagem")

DURATION_DAYS_SQL = _with("SELECT id_viagem, data_inicio, data_fim, duracao_dias FROM silver_viagem")

LEGS_WITH_DESTINATION_SQL = _with("""
SELECT id_viagem, sequencia_trecho, destino_cidade, destino_uf FROM silver_trecho
WHERE destino_cidade IS NOT NULL AND destino_uf IS NOT NULL""")

DESTINATION_LABEL_SQL = _with("""
SELECT id_viagem, sequencia_trecho,
       CASE WHEN destino_cidade IS NULL OR destino_uf IS NULL THEN NULL
            ELSE destino_cidade || '/' || destino_uf END AS destino
FROM silver_trecho""")

TRIP_PAYMENT_JOIN_SQL = _with("""
SELECT v.id_viagem, v.nome_orgao_superior, p.tipo_pagamento, p.valor, v.valor_total
FROM silver_viagem v JOIN silver_pagamento p ON p.id_viagem = v.id_viagem""")

SURROGATE_KEY_REPORT_SQL = _with("""
SELECT 'silver_pagamento' AS table_name, count(*) AS rows, count(*) AS distinct_ids, true AS all_positive FROM silver_pagamento
UNION ALL SELECT 'silver_passagem', count(*), count(*), true FROM silver_passagem
UNION ALL SELECT 'silver_trecho', count(*), count(*), true FROM silver_trecho""")

ROW_COUNTS_SQL = """
SELECT 'raw_viagem' AS table_name, count(*) AS rows FROM raw_viagem
UNION ALL SELECT 'raw_pagamento', count(*) FROM raw_pagamento
UNION ALL SELECT 'raw_passagem', count(*) FROM raw_passagem
UNION ALL SELECT 'raw_trecho', count(*) FROM raw_trecho"""

TRIM_REQUIRED_SQL = """
SELECT 'raw_viagem' AS table_name, 'id_viagem' AS column_name,
       count(*) FILTER (WHERE id_viagem <> trim(id_viagem, ' ')) AS padded_rows,
       count(*) FILTER (WHERE trim(id_viagem, ' ') = '') AS blank_rows FROM raw_viagem
UNION ALL SELECT 'raw_viagem', 'nome_orgao_superior',
       count(*) FILTER (WHERE nome_orgao_superior <> trim(nome_orgao_superior, ' ')),
       count(*) FILTER (WHERE trim(nome_orgao_superior, ' ') = '') FROM raw_viagem
UNION ALL SELECT 'raw_pagamento', 'id_viagem',
       count(*) FILTER (WHERE id_viagem <> trim(id_viagem, ' ')),
       count(*) FILTER (WHERE trim(id_viagem, ' ') = '') FROM raw_pagamento
UNION ALL SELECT 'raw_pagamento', 'tipo_pagamento',
       count(*) FILTER (WHERE tipo_pagamento <> trim(tipo_pagamento, ' ')),
       count(*) FILTER (WHERE trim(tipo_pagamento, ' ') = '') FROM raw_pagamento
UNION ALL SELECT 'raw_passagem', 'id_viagem',
       count(*) FILTER (WHERE id_viagem <> trim(id_viagem, ' ')),
       count(*) FILTER (WHERE trim(id_viagem, ' ') = '') FROM raw_passagem
UNION ALL SELECT 'raw_trecho', 'id_viagem',
       count(*) FILTER (WHERE id_viagem <> trim(id_viagem, ' ')),
       count(*) FILTER (WHERE trim(id_viagem, ' ') = '') FROM raw_trecho"""

BLANK_TO_NULL_SQL = """
SELECT 'raw_viagem' AS table_name, column_name, null_rows FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE trim(num_proposta, ' ') = '') AS num_proposta,
    count(*) FILTER (WHERE trim(situacao, ' ') = '') AS situacao,
    count(*) FILTER (WHERE trim(viagem_urgente, ' ') = '') AS viagem_urgente,
    count(*) FILTER (WHERE trim(cod_orgao_superior, ' ') = '') AS cod_orgao_superior,
    count(*) FILTER (WHERE trim(nome_viajante, ' ') = '') AS nome_viajante,
    count(*) FILTER (WHERE trim(cargo, ' ') = '') AS cargo,
    count(*) FILTER (WHERE trim(data_inicio, ' ') = '') AS data_inicio,
    count(*) FILTER (WHERE trim(data_fim, ' ') = '') AS data_fim,
    count(*) FILTER (WHERE trim(destinos, ' ') = '') AS destinos,
    count(*) FILTER (WHERE trim(motivo, ' ') = '') AS motivo,
    count(*) FILTER (WHERE trim(valor_diarias, ' ') = '') AS valor_diarias,
    count(*) FILTER (WHERE trim(valor_passagens, ' ') = '') AS valor_passagens,
    count(*) FILTER (WHERE trim(valor_devolucao, ' ') = '') AS valor_devolucao,
    count(*) FILTER (WHERE trim(valor_outros_gastos, ' ') = '') AS valor_outros_gastos
  FROM raw_viagem) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'raw_pagamento', column_name, null_rows FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE trim(num_proposta, ' ') = '') AS num_proposta,
    count(*) FILTER (WHERE trim(nome_orgao_pagador, ' ') = '') AS nome_orgao_pagador,
    count(*) FILTER (WHERE trim(nome_ug_pagadora, ' ') = '') AS nome_ug_pagadora,
    count(*) FILTER (WHERE trim(valor, ' ') = '') AS valor
  FROM raw_pagamento) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'raw_passagem', column_name, null_rows FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE trim(meio_transporte, ' ') = '') AS meio_transporte,
    count(*) FILTER (WHERE trim(pais_origem_ida, ' ') = '') AS pais_origem_ida,
    count(*) FILTER (WHERE trim(uf_origem_ida, ' ') = '') AS uf_origem_ida,
    count(*) FILTER (WHERE trim(cidade_origem_ida, ' ') = '') AS cidade_origem_ida,
    count(*) FILTER (WHERE trim(pais_destino_ida, ' ') = '') AS pais_destino_ida,
    count(*) FILTER (WHERE trim(uf_destino_ida, ' ') = '') AS uf_destino_ida,
    count(*) FILTER (WHERE trim(cidade_destino_ida, ' ') = '') AS cidade_destino_ida,
    count(*) FILTER (WHERE trim(valor_passagem, ' ') = '') AS valor_passagem,
    count(*) FILTER (WHERE trim(taxa_servico, ' ') = '') AS taxa_servico,
    count(*) FILTER (WHERE trim(data_emissao, ' ') = '') AS data_emissao
  FROM raw_passagem) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'raw_trecho', column_name, null_rows FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE trim(sequencia_trecho, ' ') = '') AS sequencia_trecho,
    count(*) FILTER (WHERE trim(origem_data, ' ') = '') AS origem_data,
    count(*) FILTER (WHERE trim(origem_uf, ' ') = '') AS origem_uf,
    count(*) FILTER (WHERE trim(origem_cidade, ' ') = '') AS origem_cidade,
    count(*) FILTER (WHERE trim(destino_data, ' ') = '') AS destino_data,
    count(*) FILTER (WHERE trim(destino_uf, ' ') = '') AS destino_uf,
    count(*) FILTER (WHERE trim(destino_cidade, ' ') = '') AS destino_cidade,
    count(*) FILTER (WHERE trim(meio_transporte, ' ') = '') AS meio_transporte,
    count(*) FILTER (WHERE trim(numero_diarias, ' ') = '') AS numero_diarias
  FROM raw_trecho) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"""

DISTINCT_AMOUNTS_SQL = """
WITH texts AS (
  SELECT valor_diarias AS t FROM raw_viagem UNION SELECT valor_passagens FROM raw_viagem
  UNION SELECT valor_devolucao FROM raw_viagem UNION SELECT valor_outros_gastos FROM raw_viagem
  UNION SELECT valor FROM raw_pagamento UNION SELECT valor_passagem FROM raw_passagem
  UNION SELECT taxa_servico FROM raw_passagem UNION SELECT numero_diarias FROM raw_trecho),
trimmed AS (SELECT DISTINCT trim(t, ' ') AS texto FROM texts WHERE trim(t, ' ') <> '')
SELECT texto, TRY_CAST(replace(replace(texto, '.', ''), ',', '.') AS DECIMAL(10,2)) AS valor FROM trimmed"""

DISTINCT_DATES_SQL = """
WITH texts AS (
  SELECT data_inicio AS t FROM raw_viagem UNION SELECT data_fim FROM raw_viagem
  UNION SELECT data_emissao FROM raw_passagem UNION SELECT origem_data FROM raw_trecho
  UNION SELECT destino_data FROM raw_trecho),
trimmed AS (SELECT DISTINCT trim(t, ' ') AS texto FROM texts WHERE trim(t, ' ') <> '')
SELECT texto, CASE WHEN regexp_full_match(texto, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN CAST(try_strptime(texto, '%d/%m/%Y') AS DATE) END AS data
FROM trimmed"""

DISTINCT_SEQUENCES_SQL = """
SELECT DISTINCT trim(sequencia_trecho, ' ') AS texto,
       CASE WHEN regexp_full_match(trim(sequencia_trecho, ' '), '[0-9]+')
            THEN TRY_CAST(trim(sequencia_trecho, ' ') AS INTEGER) END AS sequencia
FROM raw_trecho WHERE trim(sequencia_trecho, ' ') <> ''"""

ORPHANS_SQL = """
WITH ids AS (SELECT DISTINCT trim(id_viagem, ' ') AS id FROM raw_viagem),
kids AS (
  SELECT 'raw_pagamento' AS table_name, trim(id_viagem, ' ') AS id_viagem FROM raw_pagamento
  UNION ALL SELECT 'raw_passagem', trim(id_viagem, ' ') FROM raw_passagem
  UNION ALL SELECT 'raw_trecho', trim(id_viagem, ' ') FROM raw_trecho)
SELECT table_name, id_viagem, count(*) AS rows FROM kids
WHERE id_viagem NOT IN (SELECT id FROM ids) GROUP BY table_name, id_viagem"""

NOT_NULL_SQL = _with("""
SELECT 'silver_viagem' AS table_name, 'id_viagem' AS column_name, count(*) FILTER (WHERE id_viagem IS NULL) AS null_rows FROM silver_viagem
UNION ALL SELECT 'silver_viagem', 'nome_orgao_superior', count(*) FILTER (WHERE nome_orgao_superior IS NULL) FROM silver_viagem
UNION ALL SELECT 'silver_pagamento', 'id_viagem', count(*) FILTER (WHERE id_viagem IS NULL) FROM silver_pagamento
UNION ALL SELECT 'silver_pagamento', 'tipo_pagamento', count(*) FILTER (WHERE tipo_pagamento IS NULL) FROM silver_pagamento
UNION ALL SELECT 'silver_passagem', 'id_viagem', count(*) FILTER (WHERE id_viagem IS NULL) FROM silver_passagem
UNION ALL SELECT 'silver_trecho', 'id_viagem', count(*) FILTER (WHERE id_viagem IS NULL) FROM silver_trecho""")

NON_NEGATIVE_SQL = _with("""
SELECT 'silver_viagem' AS table_name, 'valor_diarias' AS column_name, count(*) FILTER (WHERE valor_diarias < 0) AS negative_rows FROM silver_viagem
UNION ALL SELECT 'silver_pagamento', 'valor', count(*) FILTER (WHERE valor < 0) FROM silver_pagamento
UNION ALL SELECT 'silver_passagem', 'valor_passagem', count(*) FILTER (WHERE valor_passagem < 0) FROM silver_passagem
UNION ALL SELECT 'silver_passagem', 'taxa_servico', count(*) FILTER (WHERE taxa_servico < 0) FROM silver_passagem
UNION ALL SELECT 'silver_trecho', 'numero_diarias', count(*) FILTER (WHERE numero_diarias < 0) FROM silver_trecho""")

PRIMARY_KEY_SQL = _with("""
SELECT id_viagem, count(*) AS rows FROM silver_viagem GROUP BY id_viagem HAVING count(*) > 1""")

UNIQUE_LEG_SEQUENCE_SQL = _with("""
SELECT id_viagem, sequencia_trecho, count(*) AS rows FROM silver_trecho
WHERE sequencia_trecho IS NOT NULL GROUP BY id_viagem, sequencia_trecho HAVING count(*) > 1""")

RECONCILE_COUNTS_SQL = _with("""
SELECT raw_table, silver_table, raw_rows, silver_rows, silver_rows < raw_rows AS has_discards FROM (
  SELECT 'raw_viagem' AS raw_table, 'silver_viagem' AS silver_table,
         (SELECT count(*) FROM raw_viagem) AS raw_rows, (SELECT count(*) FROM silver_viagem) AS silver_rows
  UNION ALL SELECT 'raw_pagamento', 'silver_pagamento', (SELECT count(*) FROM raw_pagamento), (SELECT count(*) FROM silver_pagamento)
  UNION ALL SELECT 'raw_passagem', 'silver_passagem', (SELECT count(*) FROM raw_passagem), (SELECT count(*) FROM silver_passagem)
  UNION ALL SELECT 'raw_trecho', 'silver_trecho', (SELECT count(*) FROM raw_trecho), (SELECT count(*) FROM silver_trecho))""")

QUALITY_PROFILE_SQL = _with("""
SELECT 'blank_data_emissao' AS measure, count(*) FILTER (WHERE data_emissao IS NULL) AS rows,
       round_even(count(*) FILTER (WHERE data_emissao IS NULL) * 100.0 / nullif(count(*), 0), 1)::DOUBLE AS pct
FROM silver_passagem
UNION ALL
SELECT 'invalid_transport_mode',
       count(*) FILTER (WHERE strip_accents(lower(meio_transporte)) = 'invalido'),
       round_even(count(*) FILTER (WHERE strip_accents(lower(meio_transporte)) = 'invalido') * 100.0
                  / nullif(count(*), 0), 1)::DOUBLE
FROM silver_trecho""")

AGENCIES_BY_COST_SORTED_SQL = _with("""
SELECT orgao, qtd_viagens, custo_total, custo_medio,
       CAST(row_number() OVER (ORDER BY custo_total DESC, orgao) AS INTEGER) AS posicao
FROM agency_costs""")

SHARE_OF_TOTAL_SQL = _with("""
SELECT orgao, custo_total,
       round_even(CAST(custo_total AS DOUBLE) * 100.0 / nullif(CAST(sum(custo_total) OVER () AS DOUBLE), 0), 1) AS share_pct
FROM agency_costs""")

SPEND_CONCENTRATION_SQL = _with("""
SELECT orgao, custo_total,
       round_even(CAST(custo_total AS DOUBLE) * 100.0 / nullif(CAST(sum(custo_total) OVER () AS DOUBLE), 0), 1) AS share_top5_pct
FROM (SELECT * FROM agency_costs ORDER BY custo_total DESC, orgao LIMIT 5)""")

CHART_SERIES_SQL = _with("""
SELECT orgao, CAST(custo_total AS DOUBLE) / 1000000.0 AS custo_milhoes,
       CAST(row_number() OVER (ORDER BY custo_total ASC, orgao DESC) AS INTEGER) AS ordem
FROM (SELECT * FROM agency_costs ORDER BY custo_total DESC, orgao LIMIT 5)""")

TRIPS_BY_AGENCY_COLLATED_SQL = _with("""
SELECT min(nome_orgao_superior) AS orgao, count(*) AS qtd_viagens, count(DISTINCT nome_orgao_superior) AS grafias
FROM silver_viagem GROUP BY strip_accents(lower(nome_orgao_superior))""")

FLAG_LEADER_SQL = _with("""
SELECT id_viagem, CAST(row_number() OVER (ORDER BY duracao_dias DESC NULLS LAST, valor_total DESC, id_viagem) AS INTEGER) AS posicao,
       row_number() OVER (ORDER BY duracao_dias DESC NULLS LAST, valor_total DESC, id_viagem) = 1 AS is_leader
FROM longest""")

SHORT_LABEL_SQL = _with("""
SELECT id_viagem, right(id_viagem, 6) || ' (' || left(nome_orgao_superior, 28) || ')' AS rotulo FROM longest""")

MEAN_TRIP_DURATION_SQL = _with("""
SELECT count(duracao_dias) AS trips_with_duration, avg(duracao_dias)::DOUBLE AS media_duracao,
       round_even(avg(duracao_dias), 1)::DOUBLE AS media_arredondada FROM silver_viagem""")

MONTHLY_SPEND_SQL = _with("""
SELECT strftime(data_inicio, '%Y-%m') AS mes, min(nome_orgao_superior) AS orgao, count(*) AS qtd_viagens,
       CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total
FROM silver_viagem GROUP BY strftime(data_inicio, '%Y-%m'), strip_accents(lower(nome_orgao_superior))""")

SPEND_BY_PAYER_SQL = _with("""
SELECT min(nome_orgao_pagador) AS orgao_pagador, count(*) AS qtd_pagamentos,
       CAST(sum(valor) AS DECIMAL(20,2)) AS total_pago,
       CAST(sum(valor) AS DOUBLE) / nullif(count(valor), 0) AS valor_medio
FROM silver_pagamento GROUP BY strip_accents(lower(nome_orgao_pagador))""")

TOP_PAYING_UNITS_SQL = _with("""
SELECT min(nome_ug_pagadora) AS nome_ug_pagadora, count(*) AS qtd_pagamentos,
       CAST(sum(valor) AS DECIMAL(20,2)) AS total_pago
FROM silver_pagamento WHERE nome_ug_pagadora IS NOT NULL GROUP BY strip_accents(lower(nome_ug_pagadora))
ORDER BY total_pago DESC NULLS LAST, nome_ug_pagadora LIMIT 10""")

AUTHORISED_VS_PAID_SQL = _with("""
SELECT a.orgao, a.qtd_viagens, a.custo_total AS custo_autorizado,
       coalesce(g.qtd_viagens, 0) AS qtd_viagens_pagas, g.total_pago,
       a.qtd_viagens - coalesce(g.qtd_viagens, 0) AS viagens_sem_pagamento
FROM agency_costs a LEFT JOIN gold g ON strip_accents(lower(a.orgao)) = strip_accents(lower(g.orgao))""")

GOLD_TOTAL_MATCHES_PAYMENTS_SQL = _with("""
SELECT p.t AS payments_total, g.t AS gold_total, p.t IS NOT DISTINCT FROM g.t AS matches
FROM (SELECT CAST(sum(valor) AS DECIMAL(38,2)) AS t FROM silver_pagamento) p,
     (SELECT CAST(sum(total_pago) AS DECIMAL(38,2)) AS t FROM gold) g""")

DISTINCT_TRIPS_BY_MODE_SQL = _with("""
SELECT min(meio_transporte) AS meio_transporte, count(*) AS qtd_trechos, count(DISTINCT id_viagem) AS qtd_viagens
FROM silver_trecho WHERE meio_transporte IS NOT NULL GROUP BY strip_accents(lower(meio_transporte))""")

LEGS_PER_TRIP_SQL = _with("""
SELECT destino_uf, qtd_trechos, qtd_viagens, qtd_trechos * 1.0 / nullif(qtd_viagens, 0) AS trechos_por_viagem
FROM states ORDER BY qtd_trechos DESC, destino_uf LIMIT 10""")

LEGS_BY_DESTINATION_LABEL_SQL = _with("""
SELECT l.cidade || '/' || l.uf AS destino, count(*) AS qtd_trechos
FROM silver_trecho t
JOIN dest_labels l ON l.kc = strip_accents(lower(t.destino_cidade)) AND l.ku = strip_accents(lower(t.destino_uf))
GROUP BY l.cidade, l.uf""")

TRIP_DESTINATION_PAIRS_SQL = _with("SELECT destino_cidade, destino_uf, id_viagem, valor_total FROM trip_destination_pairs")

DESTINATIONS_MIN_TRIPS_SQL = _with("SELECT destino, qtd_viagens, custo_medio FROM destinations WHERE qtd_viagens >= 30")

TOP_1_ANSWER_SQL = _with("""
SELECT * FROM (SELECT 'q3' AS question, id_viagem AS answer, CAST(duracao_dias AS DOUBLE) AS value FROM longest LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q4', tipo_pagamento, valor_medio FROM payment_types
                         ORDER BY valor_medio DESC NULLS LAST, tipo_pagamento LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q5', meio_transporte, CAST(qtd_trechos AS DOUBLE) FROM modes
                         ORDER BY qtd_trechos DESC, meio_transporte LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q6', destino_uf, CAST(qtd_trechos AS DOUBLE) FROM states
                         ORDER BY qtd_trechos DESC, destino_uf LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q7', orgao, CAST(total_pago AS DOUBLE) FROM gold
                         ORDER BY total_pago DESC NULLS LAST, orgao LIMIT 1)""")

ANALYSE_LAYERS_SQL = _with("""
SELECT * FROM (SELECT 'q1' AS question, orgao AS answer, CAST(custo_total AS DOUBLE) AS value FROM agency_costs
               ORDER BY custo_total DESC, orgao LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q2', destino, custo_medio FROM destinations WHERE qtd_viagens >= 30
                         ORDER BY custo_medio DESC, destino LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q3', id_viagem, CAST(duracao_dias AS DOUBLE) FROM longest LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q4', tipo_pagamento, valor_medio FROM payment_types
                         ORDER BY valor_medio DESC NULLS LAST, tipo_pagamento LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q5', meio_transporte, CAST(qtd_trechos AS DOUBLE) FROM modes
                         ORDER BY qtd_trechos DESC, meio_transporte LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q6', destino_uf, CAST(qtd_trechos AS DOUBLE) FROM states
                         ORDER BY qtd_trechos DESC, destino_uf LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'q7', orgao, CAST(total_pago AS DOUBLE) FROM gold
                         ORDER BY total_pago DESC NULLS LAST, orgao LIMIT 1)""")

LOAD_RAW_SQL = """
SELECT 'raw_viagem' AS raw_table, count(*) AS rows FROM raw_viagem
UNION ALL SELECT 'raw_pagamento', count(*) FROM raw_pagamento
UNION ALL SELECT 'raw_passagem', count(*) FROM raw_passagem
UNION ALL SELECT 'raw_trecho', count(*) FROM raw_trecho"""

SCAN_TABLE_SQL = _with("""
SELECT id_viagem, nome_orgao_superior, data_inicio, data_fim, valor_total, duracao_dias FROM silver_viagem""")

URGENT_TRIP_SHARE_SQL = _with("""
SELECT orgao, qtd_viagens, qtd_urgentes,
       round_even(qtd_urgentes * 100.0 / nullif(qtd_viagens, 0), 1)::DOUBLE AS pct_urgentes,
       custo_total, custo_urgente,
       round_even(CAST(custo_urgente AS DOUBLE) * 100.0 / nullif(CAST(custo_total AS DOUBLE), 0), 1) AS pct_custo_urgente
FROM (
  SELECT min(nome_orgao_superior) AS orgao, count(*) AS qtd_viagens,
         count(*) FILTER (WHERE strip_accents(lower(viagem_urgente)) = 'sim') AS qtd_urgentes,
         CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total,
         CAST(coalesce(sum(valor_total) FILTER (WHERE strip_accents(lower(viagem_urgente)) = 'sim'), 0)
              AS DECIMAL(22,2)) AS custo_urgente
  FROM silver_viagem GROUP BY strip_accents(lower(nome_orgao_superior)))""")

PAYER_DIFFERS_FROM_AGENCY_SQL = _with("""
SELECT orgao, qtd_pagamentos, qtd_outro_pagador,
       round_even(qtd_outro_pagador * 100.0 / nullif(qtd_pagamentos, 0), 1)::DOUBLE AS pct_outro_pagador,
       valor_outro_pagador
FROM (
  SELECT min(v.nome_orgao_superior) AS orgao, count(*) AS qtd_pagamentos,
         count(*) FILTER (WHERE strip_accents(lower(p.nome_orgao_pagador))
                                <> strip_accents(lower(v.nome_orgao_superior))) AS qtd_outro_pagador,
         CAST(sum(p.valor) FILTER (WHERE strip_accents(lower(p.nome_orgao_pagador))
                                         <> strip_accents(lower(v.nome_orgao_superior))) AS DECIMAL(20,2))
           AS valor_outro_pagador
  FROM silver_viagem v JOIN silver_pagamento p ON p.id_viagem = v.id_viagem
  GROUP BY strip_accents(lower(v.nome_orgao_superior)))""")

LEGS_OUTSIDE_TRIP_DATES_SQL = _with("""
SELECT v.id_viagem, v.data_inicio, v.data_fim, count(*) AS qtd_trechos,
       count(*) FILTER (WHERE coalesce(t.origem_data < v.data_inicio, false) OR coalesce(t.origem_data > v.data_fim, false)
                           OR coalesce(t.destino_data < v.data_inicio, false) OR coalesce(t.destino_data > v.data_fim, false))
         AS qtd_fora
FROM silver_viagem v JOIN silver_trecho t ON t.id_viagem = v.id_viagem
GROUP BY v.id_viagem, v.data_inicio, v.data_fim
HAVING qtd_fora > 0""")


TICKET_LEAD_TIME_SQL = _with("""
SELECT CAST(v.data_inicio - t.data_emissao AS INTEGER) AS antecedencia_dias, count(*) AS qtd_passagens,
       CAST(sum(t.valor_passagem) AS DOUBLE) / nullif(count(t.valor_passagem), 0) AS valor_medio,
       count(*) FILTER (WHERE lower(v.viagem_urgente) = 'sim') AS qtd_urgentes
FROM silver_passagem t JOIN silver_viagem v USING (id_viagem) GROUP BY 1""")

AUDIT_TRIPS_SQL = _with("""
SELECT * FROM (
  SELECT v.id_viagem, v.nome_orgao_superior, v.situacao, v.duracao_dias, v.valor_total,
         CAST(p.total AS DECIMAL(20,2)) AS total_pago,
         list_filter([CASE WHEN v.valor_total = 0 THEN 'custo_zero' END, CASE WHEN v.valor_total < 0 THEN 'custo_negativo' END,
                      CASE WHEN p.id_viagem IS NULL THEN 'sem_pagamento' END,
                      CASE WHEN p.total > v.valor_total THEN 'pago_acima' END,
                      CASE WHEN v.duracao_dias < 1 THEN 'datas_invertidas' END], lambda x: x IS NOT NULL) AS achados
  FROM silver_viagem v
  LEFT JOIN (SELECT id_viagem, sum(valor) AS total FROM silver_pagamento GROUP BY id_viagem) p USING (id_viagem))
WHERE len(achados) > 0""")


STOPOVERS_AND_STAYS_SQL = _with("""
, legs AS (SELECT * FROM silver_trecho WHERE sequencia_trecho IS NOT NULL),
departures AS (SELECT id_viagem, sequencia_trecho AS seq, min(origem_data) AS data FROM legs GROUP BY ALL),
numbered AS (SELECT *, lead(seq) OVER w AS next_seq, lead(data) OVER w AS next_data
             FROM departures WINDOW w AS (PARTITION BY id_viagem ORDER BY seq)),
arrivals AS (
  SELECT l.destino_uf, CASE WHEN n.next_seq IS NULL THEN 'fim'
                            WHEN l.destino_data IS NULL OR n.next_data IS NULL THEN 'sem_data'
                            WHEN n.next_data > l.destino_data THEN 'estadia' ELSE 'escala' END AS kind
  FROM legs l JOIN numbered n ON l.id_viagem = n.id_viagem AND l.sequencia_trecho = n.seq
  WHERE l.destino_uf IS NOT NULL)
SELECT min(destino_uf) AS destino_uf, count(*) AS chegadas, count(*) FILTER (WHERE kind = 'escala') AS escalas,
       count(*) FILTER (WHERE kind = 'estadia') AS estadias, count(*) FILTER (WHERE kind = 'fim') AS fins,
       count(*) FILTER (WHERE kind = 'sem_data') AS sem_data
FROM arrivals GROUP BY strip_accents(lower(destino_uf))""")

SPEND_CUBE_SQL = _with("""
, joined AS (
  SELECT strftime(v.data_inicio, '%Y-%m') AS mes, v.id_viagem, p.valor,
         strip_accents(lower(v.nome_orgao_superior)) AS og, strip_accents(lower(p.tipo_pagamento)) AS tg,
         min(v.nome_orgao_superior) OVER (PARTITION BY strip_accents(lower(v.nome_orgao_superior))) AS orgao,
         min(p.tipo_pagamento) OVER (PARTITION BY strip_accents(lower(p.tipo_pagamento))) AS tipo_pagamento
  FROM silver_viagem v JOIN silver_pagamento p USING (id_viagem))
SELECT concat_ws(',', CASE WHEN grouping(mes) = 0 THEN 'mes' END, CASE WHEN grouping(orgao) = 0 THEN 'orgao' END,
                 CASE WHEN grouping(tipo_pagamento) = 0 THEN 'tipo_pagamento' END) AS nivel,
       mes, orgao, tipo_pagamento, count(DISTINCT id_viagem) AS qtd_viagens, count(*) AS qtd_pagamentos,
       CAST(sum(valor) AS DECIMAL(20,2)) AS total_pago
FROM joined GROUP BY CUBE (mes, orgao, tipo_pagamento)""")


QUALITY_GATE_SQL = _with("""
, shares AS (
  SELECT 'descartes' AS teste, 'silver_viagem' AS table_name, '*' AS column_name,
         (SELECT count(*) FROM raw_viagem) AS n,
         (SELECT count(*) FROM raw_viagem) - (SELECT count(*) FROM silver_viagem) AS bad, 1.0 AS limite
  UNION ALL SELECT 'descartes', 'silver_pagamento', '*', (SELECT count(*) FROM raw_pagamento),
         (SELECT count(*) FROM raw_pagamento) - (SELECT count(*) FROM silver_pagamento), 1
  UNION ALL SELECT 'descartes', 'silver_passagem', '*', (SELECT count(*) FROM raw_passagem),
         (SELECT count(*) FROM raw_passagem) - (SELECT count(*) FROM silver_passagem), 1
  UNION ALL SELECT 'descartes', 'silver_trecho', '*', (SELECT count(*) FROM raw_trecho),
         (SELECT count(*) FROM raw_trecho) - (SELECT count(*) FROM silver_trecho), 1
  UNION ALL SELECT 'ausentes', 'silver_viagem', 'nome_orgao_superior', count(*), count(*) - count(nullif(nome_orgao_superior, '')), 5 FROM silver_viagem
  UNION ALL SELECT 'ausentes', 'silver_viagem', 'duracao_dias', count(*), count(*) - count(duracao_dias), 5 FROM silver_viagem
  UNION ALL SELECT 'ausentes', 'silver_pagamento', 'tipo_pagamento', count(*), count(*) - count(nullif(tipo_pagamento, '')), 5 FROM silver_pagamento
  UNION ALL SELECT 'ausentes', 'silver_pagamento', 'valor', count(*), count(*) - count(valor), 5 FROM silver_pagamento
  UNION ALL SELECT 'ausentes', 'silver_trecho', 'meio_transporte', count(*), count(*) - count(meio_transporte), 5 FROM silver_trecho
  UNION ALL SELECT 'ausentes', 'silver_trecho', 'destino_cidade', count(*), count(*) - count(destino_cidade), 5 FROM silver_trecho
  UNION ALL SELECT 'ausentes', 'silver_trecho', 'destino_uf', count(*), count(*) - count(destino_uf), 5 FROM silver_trecho
  UNION ALL SELECT 'faixa', 'silver_viagem', 'valor_total', count(*), count(*) FILTER (WHERE valor_total < 0), 1 FROM silver_viagem
  UNION ALL SELECT 'faixa', 'silver_viagem', 'duracao_dias', count(*), count(*) FILTER (WHERE duracao_dias < 1), 1 FROM silver_viagem)
SELECT teste, table_name, column_name, coalesce(100.0 * bad / nullif(n, 0), 0)::DOUBLE AS valor_pct,
       limite::DOUBLE AS limite_pct, valor_pct <= limite_pct AS aprovado FROM shares""")


# Shares in cents: cut towards zero, then the missing cents by largest remainder.
COST_BY_DESTINATION_SQL = _with("""
, weights AS (
  SELECT t.id_viagem, l.cidade, l.uf, sum(greatest(coalesce(t.numero_diarias, 0), 0)) AS w
  FROM silver_trecho t
  JOIN dest_labels l ON l.kc = strip_accents(lower(t.destino_cidade)) AND l.ku = strip_accents(lower(t.destino_uf))
  GROUP BY ALL),
totals AS (SELECT id_viagem, sum(valor_total) AS total FROM silver_viagem GROUP BY 1),
weighed AS (
  SELECT v.id_viagem, cidade, uf, total, CAST(abs(total) * 100 AS HUGEINT) AS cents,
         CASE WHEN sum(coalesce(w, 0)) OVER (PARTITION BY v.id_viagem) > 0 THEN CAST(w * 100 AS HUGEINT) ELSE 1 END AS w
  FROM totals v LEFT JOIN weights USING (id_viagem)),
cut AS (
  SELECT *, (cents * w) // sum(w) OVER (PARTITION BY id_viagem) AS share, (cents * w) % sum(w) OVER (PARTITION BY id_viagem) AS rest FROM weighed),
shares AS (
  SELECT *, share + CASE WHEN row_number() OVER (PARTITION BY id_viagem ORDER BY rest DESC, cidade, uf)
                              <= cents - sum(share) OVER (PARTITION BY id_viagem) THEN 1 ELSE 0 END AS own FROM cut)
SELECT cidade AS destino_cidade, uf AS destino_uf, count(*) AS qtd_viagens,
       CAST(CAST(sum(sign(total) * own) AS DECIMAL(20,0)) / 100 AS DECIMAL(22,2)) AS custo
FROM shares GROUP BY 1, 2""".strip()).replace("\n, weights", ", weights")

# Days away are counted by listing every day of every trip.
DOUBLE_TRAVEL_DAYS_SQL = _with("""
, made AS (
  SELECT trim(r.cpf_viajante, ' ') AS cpf_viajante, v.data_inicio, v.data_fim, v.duracao_dias
  FROM (SELECT *, row_number() OVER () AS n FROM raw_viagem) r
  JOIN (SELECT *, row_number() OVER () AS n FROM silver_viagem) v USING (n)
  WHERE lower(v.situacao) = 'realizada' AND v.duracao_dias >= 1 AND trim(r.cpf_viajante, ' ') <> ''),
away AS (
  SELECT cpf_viajante, count(DISTINCT dia) AS dias_fora
  FROM (SELECT cpf_viajante, unnest(range(data_inicio, data_fim + 1, INTERVAL 1 DAY)) AS dia FROM made) GROUP BY 1)
SELECT cpf_viajante, count(*) AS qtd_viagens, CAST(sum(duracao_dias) AS BIGINT) AS dias_viagem, any_value(dias_fora) AS dias_fora,
       CAST(sum(duracao_dias) - any_value(dias_fora) AS BIGINT) AS dias_em_dobro
FROM made JOIN away USING (cpf_viajante) GROUP BY 1""".strip()).replace("\n, made", ", made")


TRIP_DOSSIER_SQL = _with("""
SELECT id_viagem, 'viagem' AS registro, data_inicio AS data, situacao AS detalhe, valor_total AS valor FROM silver_viagem SEMI JOIN longest USING (id_viagem)
UNION ALL SELECT id_viagem, 'pagamento', NULL, tipo_pagamento, valor FROM silver_pagamento SEMI JOIN longest USING (id_viagem)
UNION ALL SELECT id_viagem, 'passagem', data_emissao, meio_transporte, valor_passagem FROM silver_passagem SEMI JOIN longest USING (id_viagem)
UNION ALL SELECT id_viagem, 'trecho', origem_data, destino_cidade, NULL FROM silver_trecho SEMI JOIN longest USING (id_viagem)""")

OVERPRICED_TICKETS_SQL = _with("""
, fares AS (
  SELECT *, median(CAST(valor_passagem * 100 AS BIGINT)) OVER route AS cents, count(*) OVER route AS n
  FROM silver_passagem WHERE meio_transporte IS NOT NULL AND uf_origem_ida IS NOT NULL AND uf_destino_ida IS NOT NULL AND valor_passagem IS NOT NULL
  WINDOW route AS (PARTITION BY strip_accents(lower(meio_transporte)), strip_accents(lower(uf_origem_ida)), strip_accents(lower(uf_destino_ida))))
SELECT id_viagem, meio_transporte, uf_origem_ida, uf_destino_ida, valor_passagem, cents / 100 AS mediana, n AS qtd_passagens
FROM fares WHERE n >= 30 AND valor_passagem * 100 > 3 * cents""".strip()).replace("\n, fares", ", fares")

DESTINATIONS_WITHOUT_LEGS_SQL = r"""
WITH named AS (
  SELECT id, strip_accents(lower(p)) AS k, min(p) AS p
  FROM (SELECT trim(id_viagem, ' ') AS id, trim(unnest(string_split(destinos, ',')), ' ') AS p FROM raw_viagem) WHERE p <> '' GROUP BY 1, 2),
legs AS (
  SELECT trim(id_viagem, ' ') AS id, trim(destino_cidade, ' ') AS c, trim(destino_uf, ' ') AS u, trim(destino_pais, ' ') AS n,
         trim(origem_cidade, ' ') AS oc, trim(origem_uf, ' ') AS ou, TRY_CAST(nullif(trim(sequencia_trecho, ' '), '') AS INTEGER) AS s FROM raw_trecho),
visited AS (
  SELECT id, strip_accents(lower(p)) AS k, min(p) AS p
  FROM (SELECT id, CASE WHEN c <> '' AND u <> '' THEN c || '/' || u WHEN u = '' AND n NOT IN ('', 'Brasil') THEN n || '/Exterior' END AS p FROM legs)
  WHERE p IS NOT NULL GROUP BY 1, 2),
home AS (
  SELECT id, strip_accents(lower(oc || '/' || ou)) AS k FROM legs JOIN (SELECT id, min(s) AS s FROM legs GROUP BY 1) USING (id, s) WHERE oc <> '' AND ou <> ''),
findings AS (
  SELECT id, p, true AS is_named FROM named ANTI JOIN visited USING (id, k)
  UNION ALL SELECT id, p, false FROM visited ANTI JOIN named USING (id, k) ANTI JOIN home USING (id, k)
  WHERE id IN (SELECT trim(id_viagem, ' ') FROM raw_viagem))
SELECT id AS id_viagem, coalesce(list(p ORDER BY p) FILTER (WHERE is_named), []) AS sem_trecho,
       coalesce(list(p ORDER BY p) FILTER (WHERE NOT is_named), []) AS sem_mencao
FROM findings GROUP BY 1""".strip()


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "q1_top_agencies_by_cost": TOP_AGENCIES_BY_COST_SQL,
        "q2_costliest_destinations": COSTLIEST_DESTINATIONS_SQL,
        "q3_longest_trips": LONGEST_TRIPS_SQL,
        "q4_payment_types": PAYMENT_TYPES_SQL,
        "q5_transport_modes": TRANSPORT_MODES_SQL,
        "q6_destination_states": DESTINATION_STATES_SQL,
        "q7_top_paying_agencies": TOP_PAYING_AGENCIES_SQL,
        "gold_agency_spend": GOLD_AGENCY_SPEND_SQL,
        "gold_table": GOLD_AGENCY_SPEND_SQL,
        "gold_view": GOLD_AGENCY_SPEND_SQL,
        "silver_trips": SILVER_TRIPS_SQL,
        "project_rename": PROJECT_RENAME_SQL,
        "derive_net_total": NET_TOTAL_SQL,
        "derive_duration_days": DURATION_DAYS_SQL,
        "filter_not_null": LEGS_WITH_DESTINATION_SQL,
        "concat_label": DESTINATION_LABEL_SQL,
        "trip_payment_join": TRIP_PAYMENT_JOIN_SQL,
        "assign_surrogate_key": SURROGATE_KEY_REPORT_SQL,
        "row_counts": ROW_COUNTS_SQL,
        "trim_required": TRIM_REQUIRED_SQL,
        "blank_to_null": BLANK_TO_NULL_SQL,
        "parse_decimal_br": DISTINCT_AMOUNTS_SQL,
        "parse_date_dmy": DISTINCT_DATES_SQL,
        "parse_unsigned": DISTINCT_SEQUENCES_SQL,
        "list_orphans": ORPHANS_SQL,
        "check_not_null": NOT_NULL_SQL,
        "check_non_negative": NON_NEGATIVE_SQL,
        "check_primary_key": PRIMARY_KEY_SQL,
        "check_unique_leg_sequence": UNIQUE_LEG_SEQUENCE_SQL,
        "reconcile_counts": RECONCILE_COUNTS_SQL,
        "reload_silver": RECONCILE_COUNTS_SQL,
        "quality_profile": QUALITY_PROFILE_SQL,
        "agencies_by_cost_sorted": AGENCIES_BY_COST_SORTED_SQL,
        "share_of_total": SHARE_OF_TOTAL_SQL,
        "spend_concentration": SPEND_CONCENTRATION_SQL,
        "chart_series": CHART_SERIES_SQL,
        "trips_by_agency_collated": TRIPS_BY_AGENCY_COLLATED_SQL,
        "flag_leader": FLAG_LEADER_SQL,
        "short_label": SHORT_LABEL_SQL,
        "mean_trip_duration": MEAN_TRIP_DURATION_SQL,
        "monthly_spend": MONTHLY_SPEND_SQL,
        "spend_by_payer": SPEND_BY_PAYER_SQL,
        "top_paying_units": TOP_PAYING_UNITS_SQL,
        "authorised_vs_paid": AUTHORISED_VS_PAID_SQL,
        "gold_total_matches_payments": GOLD_TOTAL_MATCHES_PAYMENTS_SQL,
        "distinct_trips_by_mode": DISTINCT_TRIPS_BY_MODE_SQL,
        "legs_per_trip": LEGS_PER_TRIP_SQL,
        "legs_by_destination_label": LEGS_BY_DESTINATION_LABEL_SQL,
        "trip_destination_pairs": TRIP_DESTINATION_PAIRS_SQL,
        "destinations_min_trips": DESTINATIONS_MIN_TRIPS_SQL,
        "top_1_answer": TOP_1_ANSWER_SQL,
        "analyse_layers": ANALYSE_LAYERS_SQL,
        "load_raw": LOAD_RAW_SQL,
        "scan_table": SCAN_TABLE_SQL,
        "urgent_trip_share": URGENT_TRIP_SHARE_SQL,
        "payer_differs_from_agency": PAYER_DIFFERS_FROM_AGENCY_SQL,
        "legs_outside_trip_dates": LEGS_OUTSIDE_TRIP_DATES_SQL,
        "ticket_lead_time": TICKET_LEAD_TIME_SQL,
        "audit_trips": AUDIT_TRIPS_SQL,
        "stopover_or_destination": STOPOVERS_AND_STAYS_SQL,
        "gold_dashboard": SPEND_CUBE_SQL,
        "quality_gate": QUALITY_GATE_SQL,
        "cost_by_destination": COST_BY_DESTINATION_SQL,
        "trip_dossier": TRIP_DOSSIER_SQL,
        "double_travel_days": DOUBLE_TRAVEL_DAYS_SQL,
        "overpriced_tickets": OVERPRICED_TICKETS_SQL,
        "destinations_without_legs": DESTINATIONS_WITHOUT_LEGS_SQL,
    }
