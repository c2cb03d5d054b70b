"""The business rules expressed as DuckDB subqueries over the input tables."""

from quarterbook.functions import sql

LINES = f"""(
    SELECT line_id, received_at, {sql.quarter_from_path("archive_path")},
           {sql.registration("reg_ans")} AS reg_ans, {sql.cleaned("cd_conta_contabil")} AS account,
           {sql.amount("vl_saldo_inicial")} AS opening, {sql.amount("vl_saldo_final")} AS closing
    FROM ledger_lines)"""

NEWEST_PERIODS = f"""(
    SELECT DISTINCT ano * 10 + trimestre FROM {LINES}
    WHERE trimestre > 0 ORDER BY 1 DESC LIMIT 3)"""

CLAIMS = f"(FROM {LINES} WHERE trimestre > 0 AND account = '41' AND closing > 0)"

ACCOUNT_LINES = (
    f"(FROM {LINES} WHERE trimestre > 0 AND reg_ans NOTNULL AND account NOTNULL)"
)

TRIAL_BALANCES = f"""(
    FROM {ACCOUNT_LINES} {sql.first_row_per_key("reg_ans, ano, trimestre, account", "line_id")})"""

IDENTITIES = f"""(
    SELECT reg_ans, {sql.fitted_cnpj("cnpj")} AS cnpj,
           coalesce({sql.trimmed("razao_social")}, '') AS razao_social
    FROM (SELECT *, {sql.registration("registro_ans")} AS reg_ans FROM registry_rows)
    {sql.first_row_per_key("reg_ans", "row_id")})"""

CONSOLIDATED = f"""(
    SELECT cnpj, razao_social, trimestre, ano, closing AS valor_despesas, line_id
    FROM {CLAIMS} JOIN {IDENTITIES} USING (reg_ans)
    WHERE cnpj NOTNULL {sql.first_row_per_key("cnpj, ano, trimestre", "line_id")})"""

NEWEST_CONSOLIDATED = f"""(
    SELECT * EXCLUDE (line_id) FROM {CONSOLIDATED}
    WHERE ano * 10 + trimestre IN {NEWEST_PERIODS})"""

REGISTRY_BY_CNPJ = f"""(
    FROM (SELECT row_id AS registry_row, {sql.padded_cnpj("cnpj")} AS cnpj,
                 registro_ans, modalidade, uf
          FROM registry_rows)
    {sql.first_row_per_key("cnpj", "registry_row")})"""

CLEANED_OPERATOR = f"""
    {sql.strict_cnpj("cnpj")} AS cnpj, {sql.cleaned("registro_ans")} AS registro_ans,
    {sql.cleaned("razao_social", 500)} AS razao_social,
    {sql.cleaned("modalidade", 200)} AS modalidade, {sql.cleaned("uf", 2)} AS uf"""

STORABLE_OPERATORS = f"""(
    SELECT * EXCLUDE (row_id)
    FROM (FROM (SELECT row_id, {CLEANED_OPERATOR} FROM registry_rows)
          WHERE cnpj NOTNULL AND length(registro_ans) <= 20 {sql.first_row_per_key("cnpj", "row_id")})
    {sql.first_row_per_key("registro_ans", "row_id")})"""

SCREENED_EXPENSES = f"""(
    SELECT *, CASE WHEN cnpj ISNULL THEN 'bad_cnpj'
                   WHEN (trimestre BETWEEN 1 AND 4 AND ano BETWEEN 2000 AND 2100) IS NOT TRUE
                       THEN 'bad_period'
                   WHEN (valor_despesas >= 0) IS NOT TRUE THEN 'bad_amount'
                   ELSE 'stored' END AS outcome
    FROM (SELECT row_id, {sql.strict_cnpj("cnpj")} AS cnpj,
                 {sql.cleaned("razao_social", 500)} AS razao_social,
                 {sql.whole_number("trimestre")} AS trimestre, {sql.whole_number("ano")} AS ano,
                 {sql.amount("valor_despesas")} AS valor_despesas
          FROM expense_imports))"""

ACCEPTED_EXPENSES = f"""(
    SELECT * EXCLUDE (outcome) FROM {SCREENED_EXPENSES} WHERE outcome = 'stored')"""

ACCEPTED_SUMMARY = f"""(
    FROM (SELECT row_id, {sql.cleaned("razao_social", 500)} AS razao_social,
                 {sql.cleaned("uf", 2)} AS uf, {sql.amount("valor_total")} AS valor_total,
                 {sql.amount("media_por_trimestre")} AS media_por_trimestre,
                 {sql.amount("desvio_padrao_despesas")} AS desvio_padrao_despesas
          FROM summary_imports)
    WHERE razao_social NOTNULL AND valor_total >= 0)"""

PARSED_IMPORTS = f"""(
    SELECT row_id, {sql.padded_cnpj("cnpj")} AS cnpj, razao_social,
           {sql.amount("valor_despesas")} AS valor_despesas
    FROM expense_imports)"""

IS_VALID_EXPENSE = f"""
    {sql.is_valid_cnpj("cnpj")} AND valor_despesas > 0 AND {sql.cleaned("razao_social")} NOTNULL"""

SUMMARY_AGGREGATES = f"""
    sum(valor_despesas) AS valor_total,
    {sql.ratio("sum(valor_despesas)", "count(*)")} AS media_por_trimestre,
    coalesce(stddev_samp(valor_despesas), 0) AS desvio_padrao_despesas"""

QUARTER_TOTALS = """(
    SELECT cnpj, ano::INT AS ano, trimestre::INT AS trimestre,
           ano::INT * 4 + trimestre - 1 AS quarter_no, sum(valor_despesas) AS valor_total
    FROM stored_expenses GROUP BY ALL)"""

OPERATOR_TOTALS = """(
    SELECT cnpj, max(razao_social) AS razao_social, sum(valor_despesas) AS valor_total
    FROM stored_expenses GROUP BY cnpj)"""

OPERATOR_PROFILES = f"""(
    SELECT cnpj, registro_ans, razao_social, modalidade, uf, 'registry' AS found_in
    FROM stored_operators
    UNION ALL
    SELECT cnpj, NULL, razao_social, NULL, NULL, 'expenses'
    FROM {OPERATOR_TOTALS} ANTI JOIN stored_operators USING (cnpj))"""
