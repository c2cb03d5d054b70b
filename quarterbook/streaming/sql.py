"""DuckDB batch queries defining each stream's expected result after all input is processed."""

from quarterbook.functions import sql
from quarterbook.rules import sql as rules

STREAM_CONSOLIDATE_LEDGER_SQL = f"""
    SELECT cnpj, ano, trimestre, razao_social, valor_despesas, line_id FROM {rules.CONSOLIDATED}"""

STREAM_FILING_ARRIVALS_SQL = f"""
    SELECT *, (received_day - last_day(make_date(ano, trimestre * 3, 1)))::INT AS days_after_close
    FROM (SELECT {sql.utc("received_at")}::DATE AS received_day, ano, trimestre,
                 count(*) AS line_count, count(DISTINCT reg_ans) AS filer_count
          FROM {rules.LINES} WHERE trimestre > 0 AND received_at NOTNULL GROUP BY ALL)"""

STREAM_LOAD_EXPENSES_SQL = f"""
    WITH screened AS {rules.SCREENED_EXPENSES}
    SELECT row_id, outcome, cnpj, ano, trimestre, valor_despesas
    FROM screened WHERE outcome = 'stored'
    UNION ALL
    SELECT row_id, outcome, NULL, NULL, NULL, NULL FROM screened WHERE outcome <> 'stored'"""

STREAM_REGISTRY_UPSERT_SQL = f"""
    WITH newest AS (
        SELECT * EXCLUDE (row_id)
        FROM (SELECT row_id, {rules.CLEANED_OPERATOR}, {sql.utc("published_at")} AS published_at
              FROM registry_editions)
        WHERE published_at NOTNULL AND cnpj NOTNULL AND length(registro_ans) <= 20
        {sql.first_row_per_key("cnpj", "published_at DESC, row_id")})
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT * FROM stored_operators ANTI JOIN newest USING (cnpj)"""

STREAM_EXPENSE_SUMMARY_SQL = f"""
    SELECT razao_social, coalesce(uf, '') AS uf, count(*) AS row_count, {rules.SUMMARY_AGGREGATES}
    FROM stored_expenses LEFT JOIN (SELECT cnpj, uf FROM stored_operators) USING (cnpj)
    WHERE {rules.IS_VALID_EXPENSE} GROUP BY 1, 2"""

STREAM_REQUESTED_OPERATORS_SQL = f"""
    SELECT request_day,
           row_number() OVER (PARTITION BY request_day ORDER BY request_count DESC, cnpj)::INT
               AS position,
           cnpj, request_count, cnpj IN (SELECT cnpj FROM stored_operators) AS registered
    FROM (SELECT {sql.utc("requested_at")}::DATE AS request_day, {sql.padded_cnpj("cnpj")} AS cnpj,
                 count(DISTINCT request_id) AS request_count
          FROM lookup_requests WHERE kind IN ('detail', 'history') GROUP BY 1, 2)
    WHERE request_day NOTNULL AND cnpj NOTNULL QUALIFY position <= 5"""
