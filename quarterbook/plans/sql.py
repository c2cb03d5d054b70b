"""Independent DuckDB reference queries that define the expected result of each batch job."""

from quarterbook.functions import sql
from quarterbook.reports.sql import build_top_growth_sql, build_top_states_sql
from quarterbook.rules import sql as rules

QUARTER_MANIFEST_SQL = f"""
    SELECT archive_id, ano, trimestre,
           dense_rank() OVER (ORDER BY ano DESC, trimestre DESC)::INT AS recency,
           recency <= 3 AS selected, octet_length(zip_bytes) AS size_bytes
    FROM (SELECT *, {sql.quarter_from_path("archive_path")} FROM filing_archives) WHERE trimestre > 0"""

CONSOLIDATE_LEDGER_SQL = f"SELECT * FROM {rules.NEWEST_CONSOLIDATED}"


def _build_summary_sql(expenses: str) -> str:
    return f"""
        SELECT razao_social, coalesce(uf, '') AS uf, {rules.SUMMARY_AGGREGATES}
        FROM {expenses} LEFT JOIN {rules.REGISTRY_BY_CNPJ} USING (cnpj)
        WHERE {rules.IS_VALID_EXPENSE} GROUP BY 1, 2"""


SUMMARIZE_EXPENSES_SQL = _build_summary_sql(rules.PARSED_IMPORTS)

VALIDATE_EXPENSES_SQL = f"""
    SELECT row_id, cnpj, valor_despesas, NOT {sql.is_valid_cnpj("cnpj")} AS bad_cnpj,
           (valor_despesas > 0) IS NOT TRUE AS bad_amount,
           {sql.cleaned("razao_social")} IS NULL AS blank_name,
           NOT (bad_cnpj OR bad_amount OR blank_name) AS is_valid
    FROM {rules.PARSED_IMPORTS}"""

ENRICH_EXPENSES_SQL = f"""
    SELECT row_id, cnpj, razao_social, coalesce(registro_ans, '') AS registro_ans,
           coalesce(modalidade, '') AS modalidade, coalesce(uf, '') AS uf,
           registry_row IS NOT NULL AS matched
    FROM {rules.PARSED_IMPORTS} LEFT JOIN {rules.REGISTRY_BY_CNPJ} USING (cnpj)"""

LOAD_WAREHOUSE_SQL = f"""
    SELECT table_name, rows_read, rows_stored, rows_read - rows_stored AS rows_rejected,
           amount_total
    FROM (SELECT 'operators', (SELECT count(*) FROM registry_rows), count(*), NULL
          FROM {rules.STORABLE_OPERATORS}
          UNION ALL
          SELECT 'expenses', (SELECT count(*) FROM expense_imports), count(*),
                 coalesce(sum(valor_despesas), 0)
          FROM {rules.ACCEPTED_EXPENSES}
          UNION ALL
          SELECT 'summary', (SELECT count(*) FROM summary_imports), count(*),
                 coalesce(sum(valor_total), 0)
          FROM {rules.ACCEPTED_SUMMARY}) counts(table_name, rows_read, rows_stored, amount_total)"""

LOAD_EXPENSES_SQL = f"""
    WITH incoming AS {rules.ACCEPTED_EXPENSES}
    SELECT cnpj, razao_social, trimestre, ano, valor_despesas
    FROM stored_expenses ANTI JOIN incoming USING (ano, trimestre)
    UNION ALL
    SELECT cnpj, razao_social, trimestre::SMALLINT, ano::SMALLINT, valor_despesas FROM incoming"""

APPEND_EXPENSES_SQL = f"""
    SELECT id, cnpj, razao_social, trimestre, ano, valor_despesas FROM stored_expenses
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM stored_expenses) + row_number() OVER (ORDER BY row_id),
           cnpj, razao_social, trimestre::SMALLINT, ano::SMALLINT, valor_despesas
    FROM {rules.ACCEPTED_EXPENSES}"""

LOAD_SUMMARY_SQL = f"""
    SELECT row_number() OVER (ORDER BY row_id) AS id, * EXCLUDE (row_id)
    FROM {rules.ACCEPTED_SUMMARY}"""

UPSERT_REGISTRY_SQL = f"""
    WITH merged AS (
        FROM {rules.STORABLE_OPERATORS} i
        ANTI JOIN stored_operators s ON s.registro_ans = i.registro_ans AND s.cnpj <> i.cnpj)
    SELECT * FROM merged
    UNION ALL BY NAME
    SELECT * FROM stored_operators ANTI JOIN merged USING (cnpj)"""

REPAIR_EXPENSE_STORE_SQL = """
    SELECT id, cnpj, razao_social, trimestre, ano, valor_despesas,
           count(*) OVER same - 1 AS removed_rows,
           sum(valor_despesas) OVER same - valor_despesas AS removed_total
    FROM stored_expenses WINDOW same AS (PARTITION BY cnpj, ano, trimestre)
    QUALIFY row_number() OVER (same ORDER BY valor_despesas = 0, id) = 1"""

REPLAY_REGISTRY_LOADS_SQL = f"""
    WITH RECURSIVE cleaned AS (
        SELECT DISTINCT row_id, published_at, {rules.CLEANED_OPERATOR} FROM registry_editions),
    usable AS (
        SELECT row_id, cnpj, registro_ans, [razao_social, modalidade, uf] AS rest,
               dense_rank() OVER (ORDER BY published_at) AS load_no
        FROM cleaned WHERE published_at NOTNULL AND cnpj NOTNULL AND length(registro_ans) <= 20),
    claims AS MATERIALIZED (
        FROM (FROM usable {sql.first_row_per_key("load_no, cnpj", "row_id")})
        {sql.first_row_per_key("load_no, registro_ans", "row_id")}),
    before_load(load_no, cnpj, registro_ans, rest) AS (
        SELECT 1::BIGINT, cnpj, registro_ans, [razao_social, modalidade, uf]
        FROM (FROM stored_operators UNION ALL BY NAME SELECT NULL AS cnpj)
        UNION ALL
        SELECT load_no + 1, cnpj, registro_ans, rest
        FROM (SELECT *, 2 AS precedence FROM before_load
              UNION ALL
              SELECT c.load_no, c.cnpj, c.registro_ans, c.rest, 1 FROM claims c
              SEMI JOIN before_load USING (load_no)
              ANTI JOIN before_load s ON s.registro_ans = c.registro_ans AND s.cnpj <> c.cnpj)
        WHERE load_no < (SELECT max(load_no) FROM claims) {sql.first_row_per_key("cnpj", "precedence")})
    SELECT row_id, cleaned.cnpj,
           CASE WHEN row_id NOT IN (SELECT row_id FROM usable) THEN 'unusable'
                WHEN c.cnpj ISNULL THEN 'repeated'
                WHEN holder.cnpj NOTNULL THEN 'refused'
                WHEN own.cnpj ISNULL THEN 'inserted'
                WHEN own.registro_ans = c.registro_ans AND own.rest IS NOT DISTINCT FROM c.rest
                    THEN 'unchanged'
                ELSE 'updated' END AS outcome,
           holder.cnpj AS held_by
    FROM cleaned LEFT JOIN claims c USING (row_id)
    LEFT JOIN before_load own ON own.load_no = c.load_no AND own.cnpj = c.cnpj
    LEFT JOIN before_load holder ON holder.load_no = c.load_no
        AND holder.registro_ans = c.registro_ans AND holder.cnpj <> c.cnpj"""

BUCKET_STORE_SQL = f"""
    SELECT totals.*, registro_ans, uf
    FROM {rules.OPERATOR_TOTALS} totals LEFT JOIN stored_operators USING (cnpj)"""

REGISTRY_HISTORY_SQL = f"""
    WITH editions AS (
        FROM (SELECT row_id, {sql.strict_cnpj("cnpj")} AS cnpj,
                     {sql.utc("published_at")} AS valid_from,
                     struct_pack(registro_ans := {sql.cleaned("registro_ans")},
                                 razao_social := {sql.cleaned("razao_social")},
                                 modalidade := {sql.cleaned("modalidade")},
                                 uf := {sql.cleaned("uf")}) AS profile
              FROM registry_editions)
        WHERE cnpj NOTNULL AND valid_from NOTNULL {sql.first_row_per_key("cnpj, valid_from", "row_id")})
    SELECT cnpj, valid_from,
           lead(valid_from) OVER (PARTITION BY cnpj ORDER BY valid_from) AS valid_to, profile.*
    FROM (FROM editions
          QUALIFY profile IS DISTINCT FROM
                    lag(profile) OVER (PARTITION BY cnpj ORDER BY valid_from))"""

BACKFILL_QUARTERS_SQL = f"""
    WITH filed AS {rules.CONSOLIDATED}
    SELECT ano, trimestre, count(*) AS row_count, sum(valor_despesas) AS valor_total, backfilled
    FROM (SELECT ano, trimestre, valor_despesas, true AS backfilled FROM filed
          UNION ALL
          SELECT ano, trimestre, valor_despesas, false
          FROM stored_expenses ANTI JOIN filed USING (ano, trimestre))
    GROUP BY ALL"""

FILINGS_TO_TOP_GROWTH_SQL = build_top_growth_sql(f"""(
    SELECT * REPLACE ({sql.cleaned("razao_social", 500)} AS razao_social)
    FROM {rules.NEWEST_CONSOLIDATED} WHERE ano BETWEEN 2000 AND 2100)""")

FILINGS_TO_TOP_STATES_SQL = build_top_states_sql(f"""(
    SELECT {sql.cleaned("uf", 2)} AS uf, valor_total
    FROM ({_build_summary_sql(rules.NEWEST_CONSOLIDATED)}))""")

EXPORT_EXPENSES_CSV_SQL = """
    SELECT nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social,
           trimestre::INT AS trimestre, ano::INT AS ano, valor_despesas
    FROM stored_expenses"""

EXPORT_EXPENSES_ZIP_SQL = """
    SELECT ano::INT AS ano, trimestre::INT AS trimestre, count(*) AS row_count,
           count(DISTINCT cnpj) AS operator_count,
           coalesce(sum(length(razao_social)), 0)::BIGINT AS name_chars,
           sum(valor_despesas) AS valor_total
    FROM stored_expenses GROUP BY 1, 2"""

LOAD_DATABASE_SQL = """
    SELECT ano::INT AS ano, trimestre::INT AS trimestre, count(*) AS row_count,
           count(DISTINCT cnpj) AS operator_count, count(registro_ans) AS registered_rows,
           count(*) - count(e.razao_social) AS unnamed_rows, sum(valor_despesas) AS valor_total
    FROM stored_expenses e LEFT JOIN stored_operators USING (cnpj) GROUP BY 1, 2"""
