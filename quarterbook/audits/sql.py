"""Independent DuckDB reference queries that define the expected output of each exact audit."""

from quarterbook.functions import sql
from quarterbook.rules import sql as rules

CONSOLIDATION_FUNNEL_SQL = f"""
    SELECT CASE WHEN trimestre = 0 THEN 'no_quarter'
                WHEN ano * 10 + trimestre NOT IN {rules.NEWEST_PERIODS} THEN 'old_quarter'
                WHEN account IS DISTINCT FROM '41' THEN 'other_account'
                WHEN closing ISNULL THEN 'unreadable'
                WHEN closing <= 0 THEN 'not_positive'
                WHEN cnpj ISNULL THEN 'unidentified'
                WHEN line_id IN (SELECT line_id FROM {rules.CONSOLIDATED}) THEN 'kept'
                ELSE 'duplicate' END AS outcome,
           count(*) AS line_count, coalesce(sum(closing), 0) AS valor_total
    FROM {rules.LINES} LEFT JOIN {rules.IDENTITIES} USING (reg_ans) GROUP BY 1"""

UNMATCHED_REGISTRATIONS_SQL = f"""
    SELECT coalesce(c.reg_ans, '') AS reg_ans,
           CASE WHEN c.reg_ans ISNULL THEN 'blank' WHEN i.reg_ans ISNULL THEN 'unknown'
                ELSE 'no_cnpj' END AS reason,
           count(*) AS line_count, count(DISTINCT (ano, trimestre)) AS quarter_count,
           sum(closing) AS valor_total
    FROM {rules.CLAIMS} c LEFT JOIN {rules.IDENTITIES} i ON c.reg_ans = i.reg_ans
    WHERE cnpj ISNULL GROUP BY 1, 2"""

DUPLICATE_FILINGS_SQL = f"""
    WITH claims AS {rules.CLAIMS}
    SELECT reg_ans, ano, trimestre, kept.line_id AS kept_line_id, kept.closing AS kept_amount,
           count(*) AS discarded_lines, sum(other.closing) AS discarded_total,
           bool_or(other.closing <> kept.closing) AS conflicting
    FROM (FROM claims {sql.first_row_per_key("reg_ans, ano, trimestre", "line_id")}) kept
    JOIN claims other USING (reg_ans, ano, trimestre)
    WHERE other.line_id > kept.line_id GROUP BY ALL"""

LEDGER_DATE_AUDIT_SQL = rf"""
    SELECT ano, trimestre, coalesce(year(dated), 0)::INT AS data_ano,
           coalesce(quarter(dated), 0)::INT AS data_trimestre, count(*) AS line_count,
           coalesce(ano = year(dated) AND trimestre = quarter(dated), false) AS agrees
    FROM (SELECT {sql.quarter_from_path("archive_path")},
                 TRY_CAST(regexp_extract({sql.cleaned("data_ref", 10)},
                                         '^(20\d\d|2100)-\d\d?-\d\d?$') AS DATE) AS dated
          FROM ledger_lines)
    GROUP BY ALL"""

AMOUNT_FORMAT_AUDIT_SQL = rf"""
    WITH forms AS (
        SELECT {sql.quarter_from_path("archive_path")}, {sql.cleaned("vl_saldo_final")} AS spelled,
               {sql.amount("vl_saldo_final")} AS plain,
               CASE WHEN spelled ISNULL THEN 'blank' WHEN plain NOTNULL THEN 'readable'
                    WHEN spelled SIMILAR TO '-?\d{{1,3}}(\.\d\d\d){{1,4}},\d\d' THEN 'grouped'
                    ELSE 'unreadable' END AS amount_form
        FROM ledger_lines)
    SELECT ano, trimestre, amount_form, count(*) AS line_count,
           sum(if(amount_form = 'grouped', {sql.amount("replace(spelled, '.', '')")}, plain))
               AS valor_total
    FROM forms GROUP BY ALL"""

BALANCE_CONTINUITY_SQL = f"""
    WITH balances AS {rules.TRIAL_BALANCES}
    SELECT reg_ans, account, ano, b.trimestre, b.opening, a.closing AS previous_closing,
           b.opening::DECIMAL(28,2) - a.closing AS difference
    FROM balances a JOIN balances b USING (reg_ans, account, ano)
    WHERE b.trimestre = a.trimestre + 1 AND b.opening <> a.closing"""

ACCOUNT_ROLLUP_CHECK_SQL = f"""
    WITH balances AS (
        SELECT * REPLACE (coalesce(closing, 0) AS closing) FROM {rules.TRIAL_BALANCES}),
    links AS (
        SELECT reg_ans, ano, trimestre, parent.account, parent.closing, child.closing AS part
        FROM balances parent JOIN balances child USING (reg_ans, ano, trimestre)
        WHERE starts_with(child.account, parent.account) AND child.account <> parent.account
        {sql.first_row_per_key("child.line_id", "length(parent.account) DESC")})
    SELECT reg_ans, ano, trimestre, account, closing, sum(part) AS children_total,
           count(*) AS child_count, closing - sum(part) AS difference
    FROM links GROUP BY 1, 2, 3, 4, 5 HAVING difference <> 0"""

REGISTRY_CONFLICTS_SQL = f"""
    WITH keyed AS (
        SELECT row_id, {sql.registration("registro_ans")} AS registration,
               {sql.padded_cnpj("cnpj")} AS tax_id
        FROM registry_rows)
    SELECT key_kind, key_value, count(*) AS row_count, min(row_id) AS kept_row_id,
           count(DISTINCT partner) AS partner_count
    FROM (SELECT 'registro_ans', registration, tax_id, row_id FROM keyed
          UNION ALL
          SELECT 'cnpj', tax_id, registration, row_id FROM keyed)
         both_kinds(key_kind, key_value, partner, row_id)
    WHERE key_value NOTNULL GROUP BY ALL HAVING row_count > 1"""

REGISTRY_CHANGES_SQL = f"""
    WITH incoming AS (
        FROM (SELECT row_id, {rules.CLEANED_OPERATOR} FROM registry_rows)
        WHERE cnpj NOTNULL AND registro_ans NOTNULL {sql.first_row_per_key("cnpj", "row_id")})
    SELECT cnpj, 'changed' AS change,
           concat_ws(',', if(i.registro_ans <> s.registro_ans, 'registro_ans', NULL),
                     if(i.razao_social IS DISTINCT FROM s.razao_social, 'razao_social', NULL),
                     if(i.modalidade IS DISTINCT FROM s.modalidade, 'modalidade', NULL),
                     if(i.uf IS DISTINCT FROM s.uf, 'uf', NULL)) AS changed_fields
    FROM incoming i JOIN stored_operators s USING (cnpj) WHERE changed_fields <> ''
    UNION ALL SELECT cnpj, 'added', '' FROM incoming ANTI JOIN stored_operators USING (cnpj)
    UNION ALL SELECT cnpj, 'absent', '' FROM stored_operators ANTI JOIN incoming USING (cnpj)"""

SIMILAR_OPERATOR_NAMES_SQL = f"""
    WITH spellings AS (
        SELECT DISTINCT {sql.folded("razao_social")} AS spelling
        FROM (SELECT razao_social FROM registry_rows
              UNION SELECT razao_social FROM stored_operators)),
    grams AS (
        SELECT *, count(*) OVER (PARTITION BY spelling) AS gram_count
        FROM (SELECT DISTINCT spelling,
                     substr(spelling, unnest(range(1, length(spelling) - 1)), 3) AS gram
              FROM spellings))
    SELECT a.spelling AS name_a, b.spelling AS name_b,
           count(*) / (a.gram_count + b.gram_count - count(*)) AS similarity
    FROM grams a JOIN grams b ON a.gram = b.gram AND a.spelling < b.spelling
    GROUP BY a.spelling, b.spelling, a.gram_count, b.gram_count HAVING similarity >= 0.8"""

LINK_OPERATOR_IDENTITIES_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        FROM (SELECT DISTINCT {sql.registration("registro_ans")} AS registration,
                     {sql.padded_cnpj("cnpj")} AS cnpj
              FROM (SELECT registro_ans, cnpj FROM registry_rows
                    UNION SELECT registro_ans, cnpj FROM registry_editions
                    UNION SELECT registro_ans, cnpj FROM stored_operators))
        WHERE registration NOTNULL AND {sql.is_valid_cnpj("cnpj")} AND cnpj <> repeat('0', 14)),
    reach(origin, cnpj) AS (
        SELECT cnpj, cnpj FROM links
        UNION
        SELECT origin, b.cnpj
        FROM reach JOIN links a USING (cnpj) JOIN links b USING (registration))
    SELECT origin AS cnpj, min(links.cnpj) AS group_cnpj, count(DISTINCT links.cnpj) AS cnpj_count,
           count(DISTINCT registration) AS registration_count
    FROM reach JOIN links ON links.cnpj = reach.cnpj GROUP BY origin"""

AUDIT_CNPJ_SQL = f"""
    SELECT raw_cnpj, occurrences, {sql.padded_cnpj("bare")} AS padded_cnpj,
           {sql.fitted_cnpj("bare")} AS fitted_cnpj, {sql.strict_cnpj("bare")} AS strict_cnpj,
           {sql.check_digits("bare")} AS expected_digits, {sql.is_valid_cnpj("bare")} AS is_valid,
           {sql.format_cnpj("bare")} AS display_cnpj
    FROM (SELECT cnpj AS raw_cnpj, {sql.digits("cnpj")} AS bare, count(*) AS occurrences
          FROM (SELECT cnpj FROM expense_imports UNION ALL SELECT cnpj FROM registry_rows)
          WHERE cnpj NOTNULL GROUP BY ALL)"""

SUGGEST_CNPJ_REPAIRS_SQL = f"""
    WITH bad AS (
        FROM {rules.PARSED_IMPORTS} WHERE cnpj NOTNULL AND NOT {sql.is_valid_cnpj("cnpj")}),
    good AS (FROM stored_operators WHERE {sql.is_valid_cnpj("cnpj")})
    SELECT bad.cnpj AS bad_cnpj, good.cnpj AS candidate_cnpj, count(*) AS row_count,
           coalesce(bool_or(lower({sql.cleaned("bad.razao_social")})
                            = lower({sql.cleaned("good.razao_social")})), false) AS same_name
    FROM bad JOIN good ON levenshtein(bad.cnpj, good.cnpj) = 1 GROUP BY ALL"""

_RAW_COLUMNS = {
    "registry_rows": ("registro_ans", "cnpj", "razao_social", "modalidade", "uf"),
    "expense_imports": ("cnpj", "razao_social", "trimestre", "ano", "valor_despesas"),
    "summary_imports": ("razao_social", "uf", "valor_total"),
}
_RAW_VALUES = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', {sql.cleaned(column)} FROM {table}"
    for table, columns in _RAW_COLUMNS.items()
    for column in columns
)

CHECK_CONSTRAINTS_SQL = f"""
    WITH cells(table_name, column_name, cell) AS ({_RAW_VALUES}),
    checks(table_name, column_name, rule, low, high) AS (VALUES
        ('registry_rows', 'registro_ans', 'required', NULL, NULL),
        ('registry_rows', 'cnpj', 'required', NULL, NULL),
        ('registry_rows', 'registro_ans', 'unique', NULL, NULL),
        ('registry_rows', 'cnpj', 'unique', NULL, NULL),
        ('registry_rows', 'registro_ans', 'width', NULL, 20),
        ('registry_rows', 'cnpj', 'width', NULL, 14),
        ('registry_rows', 'razao_social', 'width', NULL, 500),
        ('registry_rows', 'modalidade', 'width', NULL, 200),
        ('registry_rows', 'uf', 'width', NULL, 2),
        ('expense_imports', 'cnpj', 'required', NULL, NULL),
        ('expense_imports', 'trimestre', 'required', NULL, NULL),
        ('expense_imports', 'ano', 'required', NULL, NULL),
        ('expense_imports', 'valor_despesas', 'required', NULL, NULL),
        ('expense_imports', 'cnpj', 'width', NULL, 14),
        ('expense_imports', 'razao_social', 'width', NULL, 500),
        ('expense_imports', 'trimestre', 'range', 1, 4),
        ('expense_imports', 'ano', 'range', 2000, 2100),
        ('expense_imports', 'valor_despesas', 'range', 0, NULL),
        ('summary_imports', 'razao_social', 'required', NULL, NULL),
        ('summary_imports', 'valor_total', 'required', NULL, NULL),
        ('summary_imports', 'razao_social', 'width', NULL, 500),
        ('summary_imports', 'uf', 'width', NULL, 2),
        ('summary_imports', 'valor_total', 'range', 0, NULL))
    SELECT table_name, column_name, rule,
           CASE WHEN rule = 'required' THEN count(cells.column_name) - count(cell)
                WHEN rule = 'unique' THEN count(cell) - count(DISTINCT cell)
                WHEN rule = 'width' THEN count(*) FILTER (length(cell) > high)
                WHEN high ISNULL THEN count(cell) - count(*) FILTER ({sql.amount("cell")} >= low)
                ELSE count(cell) - count(*) FILTER ({sql.whole_number("cell")} BETWEEN low AND high)
           END AS violations
    FROM checks LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name, rule, high"""

RESTATED_EXPENSES_SQL = f"""
    WITH held AS {rules.QUARTER_TOTALS},
    incoming AS (
        SELECT cnpj, ano, trimestre, sum(valor_despesas) AS incoming_total
        FROM {rules.ACCEPTED_EXPENSES} GROUP BY ALL)
    SELECT cnpj, ano, trimestre,
           CASE WHEN valor_total ISNULL THEN 'added' WHEN incoming_total ISNULL THEN 'removed'
                ELSE 'restated' END AS change,
           valor_total AS stored_total, incoming_total,
           coalesce(incoming_total, 0) - coalesce(valor_total, 0) AS difference
    FROM (FROM held SEMI JOIN incoming USING (ano, trimestre))
    FULL JOIN (FROM incoming SEMI JOIN held USING (ano, trimestre)) USING (cnpj, ano, trimestre)
    WHERE valor_total IS DISTINCT FROM incoming_total"""

NAME_CONFLICTS_SQL = """
    SELECT cnpj, razao_social, min(ano::INT * 10 + trimestre) AS first_period,
           max(ano::INT * 10 + trimestre) AS last_period, count(*) AS row_count,
           sum(valor_despesas) AS valor_total, count(*) OVER same_id AS name_count,
           razao_social = max(razao_social) OVER same_id AS is_listed
    FROM stored_expenses WHERE razao_social NOTNULL GROUP BY cnpj, razao_social
    WINDOW same_id AS (PARTITION BY cnpj) QUALIFY name_count > 1"""

FILING_GAPS_SQL = f"""
    WITH filed AS {rules.QUARTER_TOTALS},
    due AS (
        SELECT cnpj, latest, unnest(generate_series(earliest, latest))::INT AS quarter_no
        FROM (SELECT cnpj, min(quarter_no) AS earliest, max(max(quarter_no)) OVER () AS latest
              FROM filed GROUP BY cnpj)),
    unfiled AS (
        SELECT *, quarter_no // 4 * 10 + quarter_no % 4 + 1 AS period,
               quarter_no - row_number() OVER (PARTITION BY cnpj ORDER BY quarter_no) AS run
        FROM due ANTI JOIN filed USING (cnpj, quarter_no))
    SELECT cnpj, min(period) AS from_period, max(period) AS to_period,
           count(*)::INT AS quarter_count, bool_or(quarter_no = latest) AS still_open
    FROM unfiled GROUP BY cnpj, run"""

EXPENSE_OUTLIERS_SQL = f"""
    WITH totals AS {rules.QUARTER_TOTALS},
    medians AS (
        SELECT cnpj, list(valor_total ORDER BY valor_total)[(count(*) + 1) // 2] AS median_total
        FROM totals GROUP BY cnpj HAVING count(*) >= 4)
    SELECT cnpj, ano, trimestre, valor_total, median_total,
           if(valor_total > median_total, 'high', 'low') AS direction
    FROM totals JOIN medians USING (cnpj)
    WHERE valor_total > 3 * median_total OR 3 * valor_total < median_total"""

REPORT_COVERAGE_SQL = f"""
    SELECT ano::INT AS ano, trimestre::INT AS trimestre,
           CASE WHEN NOT {sql.is_valid_cnpj("cnpj")} THEN 'bad_cnpj'
                WHEN valor_despesas <= 0 THEN 'zero_amount'
                WHEN {sql.cleaned("e.razao_social")} ISNULL THEN 'blank_name'
                WHEN registro_ans ISNULL THEN 'unregistered'
                WHEN coalesce(uf, '') = '' THEN 'no_state'
                ELSE 'covered' END AS status,
           count(*) AS row_count, count(DISTINCT cnpj) AS operator_count,
           sum(valor_despesas) AS valor_total
    FROM stored_expenses e LEFT JOIN stored_operators USING (cnpj) GROUP BY 1, 2, 3"""
